"""Stored data repaired and reorganized: compared with plain Python, and run again."""

from collections import defaultdict

import pytest

from tests import model
from tests.sql_compare import difference
from tradewire.operators import compaction, sinks
from tradewire.plans import fix_queries


def test_unfinished_packing_changes_nothing(spark, scratch):
    lines = spark.createDataFrame([("A", "x"), ("A", ""), ("A", "x"), ("B", "b\r\nc")], "stream string, line string")
    compaction.pack_archive(lines, f"{scratch}/a", 2)
    lines.limit(1).select("line").write.text(f"{scratch}/a/version=2/stream=A")  # as a stopped run leaves it
    read = lambda: sorted((r.stream, r.line) for r in compaction.read_packed_archive(spark, f"{scratch}/a").collect())
    assert read() == [("A", ""), ("A", "x"), ("A", "x"), ("B", "bc")]
    assert compaction.pack_archive(lines, f"{scratch}/a", 2) == 2 and len(read()) == 4
    compaction.pack_archive(lines.limit(0), f"{scratch}/empty", 2)
    assert compaction.read_packed_archive(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_are_republished_in_order(spark, data_dir, scratch, folder):
    first, unusable = {}, 0
    for r in spark.read.parquet(f"{data_dir}/{folder}/fix_sessions.parquet").collect():
        _, text = model.decode(r.type, r.raw_message)
        if text is None or model.route(r.type) != "FIX" or not model.fix_well_formed(text):
            continue
        value = lambda tag: next((f.split("=", 1)[1] for f in text.split("\x01") if f.startswith(f"{tag}=")), "")
        number = value(34)
        if not (number.isascii() and number.isdigit() and len(number) <= 18):
            unusable += 1
            continue
        key, delivery = (value(49), value(56), int(number)), (r.received_at, r.guid is None, r.guid or "")
        first[key] = min(first.get(key, delivery), delivery)
    places, want = defaultdict(int), []
    for key in sorted(first):
        places[key[:2]] += 1
        at, no_id, guid = first[key]
        want.append((*key, places[key[:2]], None if no_id else guid, at))
    out = f"{scratch}/out"
    got = fix_queries.republish_fix_in_order(spark, f"{data_dir}/{folder}", output=out)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == want
    assert sinks.read_tables(spark, out, "quarantine").count() == unusable
    outbox = sinks.read_tables(spark, out, "outbox").where("value not like '<message>%'")
    assert outbox.count() == 0
