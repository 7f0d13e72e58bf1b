"""The text archive's migration, the sinks compared id by id, and outboxes per path."""

from collections import Counter

import pytest

from tests import model
from tests.sql_compare import difference, duck_tables
from tradewire.operators import sinks
from tradewire.plans import archive_queries, jobs
from tradewire.plans.tables import parsed_envelopes
from tradewire.schemas import FIX_TAG_COLUMNS
from tradewire.sources.archive import read_archive


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_migration_matches_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = archive_queries.migrate_text_archive(spark, tables)
    assert difference(got, duck_tables(tables, ["archive_lines"]), archive_queries.MIGRATE_TEXT_ARCHIVE_SQL) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sinks_are_counted_id_by_id(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {(r["stream"], r["id"]): tuple(r)[2:] for r in archive_queries.reconcile_sinks(spark, tables).collect()}
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    landed = Counter((r["outcome"], r["guid"]) for r in parsed_envelopes(spark, tables).select("outcome", "guid").collect() if r["outcome"] != "DEAD")
    streams = {"HIVE_FIX": "FIX", "HIVE_XMLTXT": "XML_TXT", "fix": "FIX", "xml_txt": "XML_TXT", "FIX": "FIX", "XML_TXT": "XML_TXT"}
    lines = Counter((streams.get(r["stream"]), r["line"].split(",")[0]) for r in read("archive_lines").collect() if r["line"])
    raw = Counter((streams.get(r["stream"]), r["id"]) for r in read("raw_archive").select("stream", "id").collect())
    docs = Counter((streams.get(r["index_name"]), r["doc_id"]) for r in read("index_snapshot").select("index_name", "doc_id").collect())
    lines = Counter({k: n for k, n in lines.items() if k[1] != "null"})
    keys = {k for c in (landed, lines, raw, docs) for k in c if None not in k}
    assert got == {k: (landed[k], lines[k], raw[k], docs[k]) for k in keys}


def test_each_path_has_its_own_outbox(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = jobs.republish_by_path(spark, tables).collect()
    assert Counter(r["value"] for r in got) == Counter(r["value"] for r in jobs.republish_to_outbox(spark, tables).collect())
    landed = parsed_envelopes(spark, tables).where("outcome != 'DEAD'").select("path").collect()
    assert Counter(r["path"] for r in got) == Counter(r["path"] for r in landed)


def test_migrated_dates_stay_text(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    archive_queries.migrate_text_archive(spark, tables, output=f"{scratch}/out")
    fix = spark.read.parquet(f"{scratch}/out/fix")
    want = read_archive(spark.read.parquet(f"{scratch}/out/lines").where("outcome = 'migrated'"), "HIVE_FIX")
    assert dict(fix.dtypes)["tag75"] == "string"
    assert Counter(r["tag75"] for r in fix.collect()) == Counter(r["tag75"] for r in want.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuilt_index_has_the_latest_usable_copies(spark, data_dir, scratch, folder):
    tables, latest, unusable = f"{data_dir}/{folder}", {}, 0
    for r in spark.read.parquet(f"{tables}/raw_archive.parquet").collect():
        if r.stream == "FIX" and not model.fix_well_formed(r.content):
            unusable += 1
        elif r.stream in ("FIX", "XML_TXT"):
            values = (*model.fix_tags(r.content), None) if r.stream == "FIX" else (*[None] * 7, "RAW" if r.content.startswith("<message>") else "XML")
            latest[r.stream.lower(), r.id] = max(latest.get((r.stream.lower(), r.id), ()), (r.written_at, r.name, values), key=lambda x: x[:2])
    got = archive_queries.rebuild_search_index(spark, tables, output=f"{scratch}/out").collect()
    assert {(r.index_name, r.doc_id): tuple(r)[2:] for r in got} == {key: copy[2] for key, copy in latest.items()} and len(got) == len(latest)
    written = sinks.read_index_bulk(spark, f"{scratch}/out/index").collect()
    assert Counter((r["index_name"], r["id"]) for r in written) == Counter(list(latest))
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == unusable


def test_a_line_break_in_a_file_name_keeps_one_line(spark, scratch):
    record = spark.createDataFrame([("x", "a\r\nb,c.xml", "XML", "x", "<a>\n</a>")], "id string, sourceId string, contentType string, tradeId string, raw_message string")
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("id", *FIX_TAG_COLUMNS, "raw_message")))
    sinks.write_rolling_archive(none, record, f"{scratch}/archive")
    assert [tuple(r) for r in sinks.read_rolling_archive(spark, f"{scratch}/archive").collect()] == [("HIVE_XMLTXT", "x,ab,c.xml,XML,x")]


def test_topic_batches_are_compressed():
    assert sinks.kafka_producer_options(topic="t")["kafka.compression.type"] == "gzip"
    assert sinks.kafka_producer_options(**{"kafka.compression.type": "lz4"}) == {"kafka.compression.type": "lz4"}
