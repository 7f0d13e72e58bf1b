"""Jobs that run until they are stopped, and raw copies over many batches."""

from collections import Counter, defaultdict

import pytest

from tradewire.operators import sinks
from tradewire.operators.normalize import decode_envelopes
from tradewire.plans import jobs
from tradewire.plans.tables import parsed_envelopes
from tradewire.schemas import ENVELOPE_SCHEMA
from tradewire.session import path_exists
from tradewire.streaming import ingest

PATHS = (1, 2, 5)


def part_of(data_dir, spark, part):
    return spark.read.parquet(f"{data_dir}/sf0.001/envelopes.parquet").where(f"path in {PATHS} and crc32(guid) % 3 = {part}")


def received(spark, out):
    """Input rows that all sinks are done with."""
    if not path_exists(spark, f"{out}/RECEIPTS/batch_id=0/_SUCCESS"):
        return 0
    return spark.read.parquet(f"{out}/RECEIPTS").where("sink in ('archive', 'dead_letters')").groupBy().sum("records").first()[0]


def test_a_running_job_takes_in_what_lands_and_goes_on_after_a_stop(spark, data_dir, scratch):
    folders, out = {path: f"{scratch}/in{path}" for path in PATHS}, f"{scratch}/out"
    sizes = [part_of(data_dir, spark, part).count() for part in range(3)]

    def land(part):
        for path, folder in folders.items():
            part_of(data_dir, spark, part).where(f"path = {path}").drop("path").coalesce(1).write.mode("append").parquet(folder)

    landed = []

    def both_parts_done():
        if received(spark, out) == sizes[0] and not landed:
            landed.append(land(1))  # while the job waits for more
        return received(spark, out) == sizes[0] + sizes[1]

    land(0)
    jobs.run_paths_until(spark, folders, out, both_parts_done, "1 second")
    land(2)
    got = jobs.run_paths_until(spark, folders, out, lambda: received(spark, out) >= sum(sizes), "1 second").collect()

    want = Counter()
    for r in parsed_envelopes(spark, f"{data_dir}/sf0.001").where(f"path in {PATHS} and guid is not null").select("path", "outcome").collect():
        want.update((r.path, sink) for sink in (["dead_letters"] if r.outcome == "DEAD" else ["republish", "archive", "index"]))
    assert {(r.path, r.sink): r.records for r in got} == {(path, sink): want[path, sink] for path in PATHS for sink in ("republish", "archive", "index", "dead_letters")}
    of = lambda name: sum(n for (_, sink), n in want.items() if sink == name)
    assert sinks.read_rolling_archive(spark, f"{out}/archive").count() == of("archive")
    assert sinks.count_index_bulk(spark, f"{out}/index").first()[0] == of("index")
    assert sinks.read_tables(spark, out, "DEAD").count() == of("dead_letters")
    boxes = spark.read.schema("value string, path int").parquet(f"{out}/outboxes").groupBy("path").count().collect()
    assert {r["path"]: r["count"] for r in boxes} == {path: want[path, "republish"] for path in PATHS}


def test_a_failing_query_ends_the_others(spark, data_dir, scratch):
    part_of(data_dir, spark, 0).write.parquet(f"{scratch}/in")
    stream = lambda: spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/in")

    def fail(batch, batch_id):
        raise ValueError("made up for this test")

    queries = [ingest.start(stream(), process, f"{scratch}/{name}", "1 second") for name, process in (("good", lambda *_: None), ("bad", fail))]
    with pytest.raises(Exception, match="made up for this test"):
        ingest.run_until(lambda: False, queries, 0.1)
    assert not any(query.isActive for query in queries)


def numbers_of(names, called):
    return sorted(0 if n == called else int(n[len(called) + 1 : -1]) + 1 for n in names)


def test_raw_copies_follow_the_stored_numbers(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    stored, want = defaultdict(list), Counter()
    for r in spark.read.parquet(f"{tables}/raw_archive.parquet").collect():
        stored[r.stream, r.id].append(r.name)
    for _ in range(2):  # the second call finds nothing new
        rows = jobs.ingest_with_raw_copies(spark, tables, output=f"{scratch}/out").collect()
        added = defaultdict(list)
        for r in rows:
            added[r.stream, r.id].append(r.name)
        assert any(key in stored for key in added)
        for (stream, id_), names in added.items():
            first = max(numbers_of(stored[stream, id_], id_), default=-1) + 1 if id_ else 0
            assert numbers_of(names, id_ or "null") == list(range(first, first + len(names)))
    want = Counter((r.stream, r.id, r.content) for r in jobs.archive_raw_copies(spark, tables).collect())
    assert Counter((r.stream, r.id, r.content) for r in rows) == want


def test_numbers_are_merged_after_some_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGED_BATCHES", 2)
    stored = spark.createDataFrame([("XML_TXT", "x", "x(4)"), ("XML_TXT", "x", "x-old"), ("XML_TXT", "null", "null")], "stream string, id string, name string")
    rows = [(i, "f.xml", "XML", bytearray(b"<a/>"), None, None, None, 1) for i in ("x", None, "y")]
    envelopes = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    for batch_id in (0, 1, 2, 2, 3, 4):
        sinks.feed_sinks(decode_envelopes(envelopes), scratch, batch_id, sinks=("archive",), archive_raw=True, existing_raw=stored)
    names = sorted(r["name"] for r in sinks.read_tables(spark, scratch, "raw_archive").collect())
    assert names == sorted([*(f"x({i})" for i in range(5, 10)), *(f"null({i})" for i in range(5)), "y", *(f"y({i})" for i in range(4))])
