"""Worked examples and edge cases on small rows built here.

All payloads below are made up for the tests.
"""

import datetime
import gzip
import hashlib
import json
import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from tradewire.operators import archive, sinks
from tradewire.operators.decode import decompress_payloads, route_by_type
from tradewire.operators.dedup import drop_redeliveries
from tradewire.operators.normalize import dead_letter_rows, fix_records, parse_envelopes, txt_records, xml_txt_records
from tradewire.plans.fix_queries import fix_timestamp
from tradewire.schemas import ENVELOPE_SCHEMA, KAFKA_SCHEMA
from tradewire.sources.kafka import split_envelopes
from tradewire.sources.landing import read_bare_text, wrap_text_messages

T0 = datetime.datetime(2026, 3, 2, 9, 0, tzinfo=datetime.timezone.utc)
FIX_EXAMPLE = (
    "8=FIX.4.4\x019=82\x0135=R\x0149=S1\x0152=20240101-09:30:00.125\x01555=2\x01600=BOND A\x01609=TNOTE"
    "\x01600=SWAP B\x01609=IRS\x0110=245\x01"
)
STV_EXAMPLE = (
    "{TradeId}=77\n{Comment}=\n{Desk}= R&D, London\n{Amount[2]}=-5.00\n{Amount[1]}=5.00\n"
    "{KW.Precision}=EUR/USD=4\n{KW.Status}=old\n{KW.Status}=new"
)
STV_EXAMPLE_XML = (
    '<message><data><property name="TradeId" value="77"/><property name="Desk" value="R&amp;D, London"/>'
    '<Amount><entry value="-5.00"/><entry value="5.00"/></Amount>'
    '<KW><property name="Precision" value="EUR/USD"/><property name="Status" value="new"/></KW></data></message>'
)


def env(spark, rows):
    """Envelope rows from (guid, filename, type, payload) tuples; str payloads are UTF-8 encoded."""
    data = []
    for i, (guid, filename, type_, payload) in enumerate(rows):
        raw = payload.encode("utf-8") if isinstance(payload, str) else payload
        data.append((guid, filename, type_, raw, "2026-03-02", "2026-04-02", T0 + datetime.timedelta(seconds=i), 1))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_fix_worked_example(spark):
    p = parse_envelopes(env(spark, [("T1", "f.fix", "FIX", FIX_EXAMPLE)]))
    fix = fix_records(p).collect()
    assert len(fix) == 1
    lines = archive.archive_fix_rows(fix_records(p)).first()
    assert lines["line"] == "T1,R,S1,20240101-09:30:00.125,,,BOND A,TNOTE"
    root = ET.fromstring(fix[0]["xml_message"])
    assert [c.tag for c in root] == ["header", "body", "trailer"]
    assert [(f.get("tag"), f.text or "") for f in root.find("body")][:2] == [("555", "2"), ("600", "BOND A")]
    strict = fix_records(parse_envelopes(env(spark, [("T1", "f.fix", "FIX", FIX_EXAMPLE)]), strict=True)).count()
    assert strict == 1


def test_stv_worked_example(spark):
    p = parse_envelopes(env(spark, [("T2", "fx.msg", "TXT", STV_EXAMPLE)]))
    rec = txt_records(p).first()
    assert rec["xml_message"] == STV_EXAMPLE_XML
    assert rec["tradeId"] == "T2"
    assert archive.archive_xmltxt_rows(txt_records(p)).first()["line"] == "T2,fx.msg,RAW,T2"


def test_routing_of_odd_types(spark):
    df = env(spark, [(f"g{i}", None, t, "x") for i, t in enumerate(["COMP_FIX", "FIX\t", "fix", "JSON", " TXT", "RAW_FIX"])])
    got = {r["type"]: r["format"] for r in route_by_type(df).collect()}
    assert got == {"COMP_FIX": "FIX", "FIX\t": "FIX", "fix": "XML", "JSON": "XML", " TXT": "TXT", "RAW_FIX": "FIX"}


def test_decoding_failures_are_dead_letters(spark):
    zipped = gzip.compress(STV_EXAMPLE.encode("utf-8"))
    rows = [
        ("ok", None, "COMP_TXT", zipped),
        ("cut", None, "COMP_TXT", zipped[:-6]),
        ("notype", None, None, "<a/>"),
        ("nopayload", None, "XML", None),
        ("badutf8", None, "XML", b"<a>\xff</a>"),
    ]
    df = env(spark, rows)
    dec = {r["guid"]: r for r in decompress_payloads(df).collect()}
    assert dec["ok"]["text"] == STV_EXAMPLE and dec["ok"]["ok"]
    assert not dec["cut"]["ok"] and dec["cut"]["text"] is None
    assert dec["badutf8"]["text"] == "<a>�</a>"
    dead = {r["guid"]: r["stage"] for r in dead_letter_rows(parse_envelopes(df)).collect()}
    assert dead == {"cut": "decode", "notype": "decode", "nopayload": "decode"}


def test_fix_rules(spark):
    no35 = "8=FIX.4.4\x019=5\x0149=S\x0110=000"
    bad_sum = FIX_EXAMPLE.replace("10=245", "10=999")
    lookalikes = "8=FIX.4.4\x019=5\x0135=D\x01135=X\x016000=Y\x0110=000"
    df = env(spark, [("no35", None, "FIX", no35), ("sum", None, "FIX", bad_sum), ("look", None, "FIX", lookalikes)])
    p = parse_envelopes(df)
    assert {r["guid"] for r in dead_letter_rows(p).collect()} == {"no35"}
    tags = {r["id"]: r for r in fix_records(p).collect()}
    assert tags["look"]["tag35"] == "D" and tags["look"]["tag600"] == ""
    strict = parse_envelopes(df, strict=True)
    assert {r["guid"] for r in dead_letter_rows(strict).collect()} == {"no35", "sum", "look"}


def test_stv_rules(spark):
    cases = [
        ("cut", "{K}=a=b\n{L}==b\n{M}="),
        ("blank_inside", "{A}=1\n\n{B}=2"),
        ("blank_end", "{A}=1\n\n\n"),
        ("nested", "{A.B[1]}=x\n{C.D.E}=y"),
        ("null_entry", "{A[1]}="),
        ("null_member", "{O.m}=v\n{O.m}="),
        ("bad_name", "{bad name[1]}=x"),
        ("crlf", "{A}=\r\n{B}=x\r\n"),
    ]
    p = parse_envelopes(env(spark, [(g, None, "TXT", t) for g, t in cases]))
    dead = {r["guid"] for r in dead_letter_rows(p).collect()}
    assert dead == {"blank_inside", "null_entry", "null_member", "bad_name"}
    xml = {r["id"]: r["xml_message"] for r in txt_records(p).collect()}
    assert xml["cut"] == '<message><data><property name="K" value="a"/><property name="L" value=""/></data></message>'
    assert "<A.B><entry value=\"x\"/></A.B>" in xml["nested"]
    assert '<C><property name="D.E" value="y"/></C>' in xml["nested"]
    assert xml["crlf"] == '<message><data><property name="A" value=""/><property name="B" value="x"/></data></message>'


def test_xml_escaping_round_trips(spark):
    value = 'a<b & "c" >d'
    p = parse_envelopes(env(spark, [("esc", None, "TXT", "{K}=" + value)]))
    root = ET.fromstring(txt_records(p).first()["xml_message"])
    assert root.find("data/property").get("value") == value


def test_archive_null_filename_and_inline_raw(spark):
    p = parse_envelopes(env(spark, [("X1", None, "XML", "a,b\r\nc")]))
    row = archive.archive_xmltxt_rows(xml_txt_records(p)).first()
    assert row["line"] == "X1,null,XML,X1"
    assert row["line_inline"] == "X1,null,XML,X1,abc"


def test_kafka_split_rules(spark):
    values = [
        b"g::::::f::::::XML::::::",
        b"a::::::b::::::c::::::d::::::e",
        b"g::::::f::::::XML::::::p::::::",
        b"g::::::::::::XML::::::p",
    ]
    rows = [(None, v, "in", 0, i, T0, 0) for i, v in enumerate(values)]
    got = {r["offset"]: r for r in split_envelopes(spark.createDataFrame(rows, KAFKA_SCHEMA)).collect()}
    assert [got[i]["ok"] for i in range(4)] == [False, False, True, True]
    assert got[2]["payload"] == "p" and got[3]["filename"] == ""


def test_bare_text_folder_is_scanned_by_many_tasks(spark, scratch):
    for n in range(100):
        with open(f"{scratch}/msg-{n}.txt", "wb") as fh:
            fh.write(b"" if n % 25 == 0 else f"<m>{n}</m>\n".encode())
    open(f"{scratch}/_SUCCESS", "wb").close()  # a marker, not a message
    messages = read_bare_text(spark, scratch)
    assert "FileScan binaryFile" in messages._jdf.queryExecution().executedPlan().toString()
    found = sorted(r["value"] for r in messages.collect())
    assert found == sorted("" if n % 25 == 0 else f"<m>{n}</m>\n" for n in range(100))


def test_bare_text_guid_is_content_hash(spark):
    text = "﻿<a/>\n"
    bare = spark.createDataFrame([(text,), (text,), ("   ",)], "value string")
    rows = wrap_text_messages(bare, "XML").collect()
    assert rows[0]["guid"] == hashlib.sha256(text.encode("utf-8")).hexdigest() == rows[1]["guid"]
    assert rows[0]["type"] == "XML" and bytes(rows[2]["raw_message"]) == b"   "


def test_rolling_archive_file_sizes(spark, scratch):
    lines = spark.range(1000).select(F.concat(F.lit("X"), F.col("id").cast("string")).alias("id")).coalesce(1)
    fix = lines.select("id", *[F.lit("").alias(f"tag{t}") for t in ["35", "49", "52", "60", "75", "600", "609"]],
                       F.lit("").alias("raw_message"))
    xt = lines.limit(0).select("id", F.lit(None).cast("string").alias("sourceId"), F.lit("XML").alias("contentType"),
                               F.col("id").alias("tradeId"), F.lit("").alias("raw_message"))
    sinks.write_rolling_archive(fix, xt, scratch, 0, max_records=300)
    folder = f"{scratch}/HIVE_FIX/batch_id=0"
    counts = sorted(sum(1 for _ in open(f"{folder}/{f}")) for f in os.listdir(folder) if f.startswith("part-"))
    assert counts == [100, 300, 300, 300]
    assert sinks.read_rolling_archive(spark, scratch).count() == 1000


def test_index_bulks_of_five(spark, scratch):
    docs = spark.range(12).coalesce(1).select(
        F.lit("fix").alias("index_name"), F.col("id").cast("string").alias("id"),
        F.to_json(F.struct(F.col("id").cast("string").alias("id"))).alias("doc"),
    )
    sinks.write_index_bulk(docs, scratch, 0, bulk_size=5)
    folder = f"{scratch}/batch_id=0/index_name=fix"
    sizes = sorted(sum(1 for _ in open(f"{folder}/{f}")) // 2 for f in os.listdir(folder) if f.startswith("part-"))
    assert sizes == [2, 5, 5]
    back = sinks.read_index_bulk(spark, scratch).collect()
    assert sorted(r["id"] for r in back) == sorted(str(i) for i in range(12))


def test_bulk_files_are_plain_files_and_replace_their_batch(spark, scratch):
    # Made-up documents with odd characters, and names that a folder can't have.
    rows = [(index, f"é{i}\u2028", f'{{"id":"{i} ü"}}') for index in ("fix", "a/b=c%", None) for i in range(7)]
    docs = spark.createDataFrame(rows, "index_name string, id string, doc string").repartition(3)
    for batch_id in (0, 0, 1):
        sinks.write_index_bulk(docs, scratch, batch_id, bulk_size=5)
    names = [name for _, _, names in os.walk(scratch) for name in names]
    # Hadoop adds a checksum file to each, and starts a process for both.
    assert not [name for name in names if name.endswith(".crc") and "part-" in name]
    assert sorted(map(str, rows * 2)) == sorted(str(tuple(r)) for r in sinks.read_index_bulk(spark, scratch).collect())
    assert sinks.count_index_bulk(spark, scratch).first()["records"] == 2 * len(rows)


def test_raw_copy_names_continue_stored_ones(spark):
    copies = spark.createDataFrame(
        [("FIX", "T1", "c", T0), ("FIX", "T1", "b", T0), ("FIX", "T1", "a", T0 + datetime.timedelta(hours=1)),
         ("FIX", "T2", "z", T0)],
        "stream string, id string, content string, received_at timestamp",
    )
    empty = spark.createDataFrame([], "stream string, id string")
    names = {r["content"]: r["name"] for r in archive.number_raw_copies(copies, empty).collect()}
    assert names == {"b": "T1", "c": "T1(0)", "a": "T1(1)", "z": "T2"}
    stored = spark.createDataFrame([("FIX", "T2"), ("FIX", "T2")], "stream string, id string")
    names = {r["content"]: r["name"] for r in archive.number_raw_copies(copies, stored).collect()}
    assert names["z"] == "T2(1)"


def test_redelivery_rule_keeps_chain_heads(spark):
    hours = [0, 20, 30, 50, 55, 80]
    rows = [("g", T0 + datetime.timedelta(hours=h)) for h in hours] + [("g", T0), (None, T0), (None, T0)]
    df = spark.createDataFrame(rows, "guid string, received_at timestamp")
    kept = drop_redeliveries(df, "guid", "received_at", 24 * 3600).collect()
    start = T0.replace(tzinfo=None)
    got = sorted((r["received_at"] - start).total_seconds() / 3600 for r in kept if r["guid"] == "g")
    assert got == [0, 30, 55, 80]
    assert sum(1 for r in kept if r["guid"] is None) == 2


def test_fix_timestamps(spark):
    df = spark.createDataFrame(
        [("20260302-09:30:00",), ("20260302-09:30:00.125",), ("20260302-09:30:00.12345",), ("20260230-09:30:00",),
         (" 20260302-09:30:00",), ("",)],
        "t string",
    )
    got = [r[0] for r in df.select(fix_timestamp("t")).collect()]
    base = datetime.datetime(2026, 3, 2, 9, 30)
    assert got[:3] == [base, base.replace(microsecond=125000), base.replace(microsecond=123450)]
    assert got[3:] == [None, None, None]


def test_repeating_groups_and_dictionary(spark):
    from tradewire.functions import fix as fixf
    from tradewire.functions import fix_dictionary as fixd

    msg = (
        "8=FIX.4.4\x019=5\x0135=AE\x0149=S\x0156=T\x0134=1\x0152=20260302-09:30:00\x01555=2\x01600=A\x01609=X"
        "\x01624=1\x01600=B\x01624=2\x0158=note\x0110=000"
    )
    p = parse_envelopes(env(spark, [("G1", None, "FIX", msg)]))
    fields = p.select(fixf.fix_field_array(F.col("fix_pieces")).alias("fields"))
    groups = fields.select(F.inline(fixd.group_instances(F.col("fields")))).collect()
    legs = [[(f["tag"], f["value"]) for f in g["fields"]] for g in groups if g["group"] == "legs"]
    assert legs == [[("600", "A"), ("609", "X"), ("624", "1")], [("600", "B"), ("624", "2")]]
    row = fields.select(
        fixd.missing_required(F.transform("fields", lambda f: f["tag"]), F.lit("AE")).alias("missing"),
        fixd.group_count_errors(F.col("fields")).alias("errors"),
    ).first()
    assert set(row["missing"]) == {"571", "570", "55", "32", "31", "75", "60", "552"}
    assert row["errors"] == []


def test_parties_of_each_side_are_groups_of_their_own(spark):
    from tradewire.functions import fix as fixf
    from tradewire.functions import fix_dictionary as fixd

    # A made-up trade report with one party, which has a sub-ID, on each of two sides.
    side = "54={0}\x0137=O{0}\x01453=1\x01448=P{0}\x01447=D\x01452=1\x01802=1\x01523=desk\x01803=2\x011=ACC{0}\x01"
    msg = "8=FIX.4.4\x019=5\x0135=AE\x01552=2\x01" + side.format(1) + side.format(2) + "10=000"
    p = parse_envelopes(env(spark, [("G1", None, "FIX", msg)]))
    fields = p.select(fixf.fix_field_array(F.col("fix_pieces")).alias("fields"))
    groups = fields.select(F.inline(fixd.group_instances(F.col("fields")))).collect()
    parties = [g for g in groups if g["group"] == "parties"]
    assert [[f["tag"] for f in g["fields"]] for g in parties] == [["448", "447", "452", "802", "523", "803"]] * 2
    assert [(g["declared"], g["instance"]) for g in parties] == [(1, 1)] * 2 and parties[0]["count_pos"] != parties[1]["count_pos"]
    sides = [[f["value"] for f in g["fields"]] for g in groups if g["group"] == "sides"]
    assert [(s[0], s[-1]) for s in sides] == [("1", "ACC1"), ("2", "ACC2")]
    assert fields.select(fixd.group_count_errors(F.col("fields"))).first()[0] == []


def test_ranking_splits_a_hot_group(spark):
    hot = spark.range(5000).select(F.lit("HOT").alias("id"), (F.col("id") * 7 % 5000).alias("t"))
    cold = spark.range(300).select(F.concat(F.lit("C"), (F.col("id") % 30).cast("string")).alias("id"), F.col("id").alias("t"))
    ranked = archive.rank_within_groups(hot.unionByName(cold), ["id"], ["t"], partitions=8).collect()
    hot_ranks = sorted((r["t"], r["rank"]) for r in ranked if r["id"] == "HOT")
    assert hot_ranks == [(t, t + 1) for t in range(5000)]
    by_id = {}
    for r in ranked:
        if r["id"] != "HOT":
            by_id.setdefault(r["id"], []).append((r["t"], r["rank"]))
    assert all(sorted(v) == [(t, i + 1) for i, (t, _) in enumerate(sorted(v))] for v in by_id.values())
