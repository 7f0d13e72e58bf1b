"""Raw copies keep every record and unique names; sequence gaps match brute force."""

from collections import Counter, defaultdict

import pytest

from tradewire.operators import sinks
from tradewire.operators.normalize import decode_envelopes
from tradewire.plans import fix_queries, jobs
from tradewire.plans.tables import parsed_envelopes
from tradewire.schemas import ENVELOPE_SCHEMA


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_record_has_a_raw_copy(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    copies = jobs.archive_raw_copies(spark, tables).collect()
    assert len(copies) == parsed_envelopes(spark, tables).where("outcome != 'DEAD'").count()
    stored = spark.read.parquet(f"{tables}/raw_archive.parquet").select("stream", "name").collect()
    names = Counter((r["stream"], r["name"]) for r in copies)
    assert max(names.values()) == 1 and not set(names) & {tuple(r) for r in stored}


def envelopes(spark, ids, type_="XML"):
    rows = [(i, "f.xml", type_, bytearray(f"<a>{n}</a>".encode()), None, None, None, 1) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_raw_names_stay_unique_over_batches_and_a_retry(spark, scratch):
    for batch_id in (0, 1, 1, 2):
        sinks.feed_sinks(decode_envelopes(envelopes(spark, ["x", "x", None])), scratch, batch_id, sinks=("archive",), archive_raw=True)
    names = [r["name"] for r in sinks.read_tables(spark, scratch, "raw_archive").collect()]
    assert sorted(names) == sorted(["x", *(f"x({i})" for i in range(5)), "null", "null(0)", "null(1)"])


def test_only_dead_letters(spark, scratch):
    dead = envelopes(spark, ["x"], "FIX")
    dead.write.parquet(f"{scratch}/envelopes.parquet")
    spark.createDataFrame([], "stream string, id string, name string, content string, written_at timestamp").write.parquet(f"{scratch}/raw_archive.parquet")
    assert jobs.archive_raw_copies(spark, scratch).count() == 0
    assert jobs.index_bulk_export(spark, scratch).count() == 0


def test_sequence_gaps_match_brute_force(spark, data_dir, monkeypatch):
    monkeypatch.setattr(fix_queries, "SEQUENCE_BLOCK", 7)
    tables = f"{data_dir}/sf0.01"
    got = Counter(map(tuple, fix_queries.fix_sequence_gaps(spark, tables).collect()))
    parsed = fix_queries.parse_envelopes(spark.read.parquet(f"{tables}/fix_sessions.parquet")).where("outcome = 'FIX'")
    seen = defaultdict(list)
    for r in parsed.select("guid", "text").collect():
        tags = {}
        for field in r["text"].split("\x01"):
            tag, _, value = field.partition("=")
            tags.setdefault(tag, value)
        number = tags.get("34", "")
        if number.isascii() and number.isdigit() and len(number) < 19:
            seen[tags.get("49", ""), tags.get("56", "")].append((int(number), r["guid"]))
    want = Counter()
    for pair, rows in seen.items():
        numbers = sorted({n for n, _ in rows})
        for a, b in zip(numbers, numbers[1:]):
            if b > a + 1:
                want[(*pair, "missing", a + 1, b - 1, 0, 0)] += 1
        for n, times in Counter(n for n, _ in rows).items():
            if times > 1:
                want[(*pair, "repeated", n, n, times, len({g for m, g in rows if m == n and g is not None}))] += 1
    assert got == want and want
