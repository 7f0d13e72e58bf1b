"""Reports over the landed tables against plain Python, one message at a time."""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests import model
from tradewire.plans import envelope_queries, fix_queries, jobs, kafka_queries, sink_queries, stv_queries
from tradewire.plans.tables import parsed_envelopes

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_dir):
    """The folder, and every envelope with its text, outcome and arrival in microseconds."""
    folder = f"{data_dir}/{request.param}"
    rows = []
    for r in spark.read.parquet(f"{folder}/envelopes.parquet").selectExpr("*", "unix_micros(received_at) as us").collect():
        _, text = model.decode(r.type, r.raw_message)
        outcome, stage = model.outcome(r.type, r.raw_message)
        rows.append({**r.asDict(), "text": text, "format": model.route(r.type), "outcome": outcome, "stage": stage})
    return folder, rows


def fix_rows(rows):
    return [r for r in rows if r["outcome"] == "FIX"]


def rows_of(df, *exprs):
    return Counter(tuple(r) for r in df.selectExpr(*exprs).collect())


def sending_micros(text):
    """A FIX time in microseconds since 1970, or None."""
    if not re.fullmatch(r"[0-9]{8}-[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", text):
        return None
    try:
        at = datetime.strptime(text[:17], "%Y%m%d-%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return (at - EPOCH) // timedelta(microseconds=1) + int(text[18:].ljust(6, "0"))


def test_dead_letters_by_stage_and_window(spark, landed):
    folder, rows = landed
    for width, key, got in (
        (None, ["stage"], envelope_queries.dead_letter_summary(spark, folder).withColumnRenamed("rows", "dead")),
        (300_000_000, ["unix_micros(window_start)", "stage"], jobs.dead_letters_by_window(spark, folder)),
    ):
        groups = defaultdict(list)
        for r in rows:
            if r["outcome"] == "DEAD":
                groups[(r["us"] // width * width, r["stage"]) if width else (r["stage"],)].append(r["guid"])
        want = Counter((*k, len(ids), len({i for i in ids if i is not None})) for k, ids in groups.items())
        assert rows_of(got, *key, "dead", "guids") == want


def test_payload_sizes(spark, landed):
    folder, rows = landed
    groups = defaultdict(list)
    for r in rows:
        if r["text"] is not None:
            groups[r["format"]].append((r["type"].startswith("COMP_"), len(r["raw_message"]), len(r["text"].encode())))
    want = Counter((f, len(g), *(sum(x[i] for x in g) for i in range(3)), max(x[2] for x in g)) for f, g in groups.items())
    assert rows_of(envelope_queries.payload_size_stats(spark, folder), "format", "messages", "compressed", "stored_bytes", "text_bytes", "max_text_bytes") == want


def test_fix_tags_and_legs(spark, landed):
    folder, rows = landed
    usage, sections, legs = defaultdict(list), {}, Counter()
    for r in fix_rows(rows):
        fields = model.fix_fields(r["text"])
        for tag, n in Counter(f[2] for f in fields).items():
            usage[tag].append(n)
        sections |= {f[2]: f[1] for f in fields}
        types = [f[4] for f in fields if f[2] == "609"]
        symbols = [f[4] for f in fields if f[2] == "600"]
        legs.update((r["guid"], i + 1, s, types[i] if i < len(types) else None) for i, s in enumerate(symbols))
    want = Counter((tag, sections[tag], len(n), sum(n), max(n)) for tag, n in usage.items())
    assert rows_of(fix_queries.fix_tag_usage(spark, folder), "tag", "section", "messages", "occurrences", "max_per_message") == want
    assert rows_of(fix_queries.fix_legs(spark, folder), "id", "leg_no", "leg_symbol", "leg_security_type") == legs


def test_fix_delays_and_senders(spark, landed):
    folder, rows = landed
    tags = [(r, dict(zip(model.TAGS, model.fix_tags(r["text"])))) for r in fix_rows(rows)]
    sent = [(r["guid"], t["49"], r["us"], sending_micros(t["52"])) for r, t in tags]
    assert rows_of(fix_queries.fix_sending_times(spark, folder), "id", "unix_micros(sending_time)") == Counter((s[0], s[3]) for s in sent)
    delays = defaultdict(list)
    for _, sender, at, since in sent:
        if since is not None:
            delays[sender].append(at - since)
    got = fix_queries.fix_latency_by_sender(spark, folder).collect()
    assert {r.tag49: r.messages for r in got} == {k: len(d) for k, d in delays.items()}
    for r in got:
        d = delays[r.tag49]
        assert [r.min_delay, r.avg_delay, r.max_delay] == pytest.approx([min(d) / 1e6, sum(d) / len(d) / 1e6, max(d) / 1e6])
    late = fix_queries.late_fix_messages(spark, folder)
    assert rows_of(late, "id", "tag49") == Counter((i, s) for i, s, at, since in sent if since is not None and at - since > 3_600_000_000)
    senders = sorted(Counter(t["49"] for _, t in tags).items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [tuple(r) for r in fix_queries.top_senders(spark, folder).orderBy("rank").collect()] == [(i, *s) for i, s in enumerate(senders, 1)]


def test_text_message_keys_and_cut_values(spark, landed):
    folder, rows = landed
    lines, cut = defaultdict(list), Counter()
    for n, r in enumerate(rows):
        entries = model.stv_entries(r["text"]) if r["text"] is not None and r["format"] == "TXT" else None
        for line_no, kind, name, member, value, full in entries or []:
            if r["outcome"] == "XML_TXT":
                lines[kind, name, member].append((n, value is None))
            if full and value != full:
                cut[r["guid"], line_no, kind, name, value, full] += 1
    want = Counter((*k, len({n for n, _ in v}), len(v), sum(null for _, null in v)) for k, v in lines.items())
    assert rows_of(stv_queries.stv_key_catalog(spark, folder), "kind", "name", "member", "messages", "lines", "null_values") == want
    assert rows_of(stv_queries.stv_truncated_values(spark, folder), "id", "line_no", "kind", "name", "value", "value_full") == cut


def test_xml_records_pass_through(spark, landed):
    folder, rows = landed
    want = Counter((r["guid"], r["filename"], "XML", "", r["text"]) for r in rows if r["outcome"] == "XML_TXT" and r["format"] == "XML")
    assert rows_of(stv_queries.normalize_xml(spark, folder), "id", "sourceId", "contentType", "xml_message", "raw_message") == want


def test_trade_is_found_by_its_id(spark, landed):
    folder, rows = landed
    records = [r for r in rows if r["outcome"] != "DEAD" and r["guid"]]
    wanted = Counter(r["guid"] for r in records).most_common(1)[0][0]
    want = Counter((r["outcome"], wanted, r["text"]) for r in records if r["guid"] == wanted)
    assert rows_of(sink_queries.trade_lookup(spark, folder, wanted), "stream", "id", "raw_message") == want
    assert sink_queries.trade_lookup(spark, folder, "no such id").count() == 0


def test_repeated_topic_values(spark, landed):
    folder, _ = landed
    copies = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/kafka_records.parquet").collect():
        copies[bytes(r.value)].append(r.partition)
    want = Counter((hashlib.sha256(v).hexdigest(), len(p), len(set(p))) for v, p in copies.items() if len(p) > 1)
    assert rows_of(kafka_queries.kafka_repeated_values(spark, folder), "value_sha256", "copies", "partitions") == want


def test_sinks_get_every_record_once(spark, landed, scratch):
    folder, rows = landed
    records = [r for r in rows if r["outcome"] != "DEAD"]
    archived = jobs.archive_rolling_files(spark, folder, output=f"{scratch}/archive")
    names = {"FIX": "HIVE_FIX", "XML_TXT": "HIVE_XMLTXT"}
    assert rows_of(archived, "stream") == Counter((names[r["outcome"]],) for r in records)
    merged = rows_of(jobs.index_upsert_snapshot(spark, folder, output=f"{scratch}/index"), "index_name", "doc_id")
    stored = spark.read.parquet(f"{folder}/index_snapshot.parquet").select("index_name", "doc_id").collect()
    assert merged == Counter({(r["outcome"].lower(), r["guid"]) for r in records} | {tuple(r) for r in stored})
    outcomes = jobs.ingest_landing_stream(spark, folder, output=f"{scratch}/stream")
    assert rows_of(outcomes, "guid", "outcome") == Counter((r["guid"], r["outcome"]) for r in rows)
    assert parsed_envelopes(spark, folder).count() == len(rows)
