"""Spark queries over the landed tables against the plain-Python model."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import model
from tradewire.plans import envelope_queries as env_q
from tradewire.plans import fix_queries as fix_q
from tradewire.plans import sink_queries as sink_q
from tradewire.plans import stv_queries as stv_q

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = pq.read_table(f"{folder}/envelopes.parquet").to_pylist()
    decoded = []
    for r in rows:
        _, text = model.decode(r["type"], r["raw_message"])
        decoded.append(dict(r, text=text, format=model.route(r["type"])))
    return folder, decoded


def good_fix(rows):
    return [r for r in rows if r["text"] is not None and r["format"] == "FIX" and model.fix_well_formed(r["text"])]


def accepted_txt(rows):
    return [r for r in rows if r["text"] is not None and r["format"] == "TXT" and model.stv_xml(r["text"]) is not None]


def test_outcomes_and_conservation(spark, tables):
    folder, rows = tables
    expected = Counter(model.outcome(r["type"], r["raw_message"]) for r in rows)
    dead = env_q.dead_letters(spark, folder).collect()
    got_dead = Counter(("DEAD", r["stage"]) for r in dead)
    assert got_dead == Counter({k: v for k, v in expected.items() if k[0] == "DEAD"})
    check = env_q.conservation_check(spark, folder).first()
    assert check["balanced"] and check["input_rows"] == len(rows)
    assert check["fix_rows"] == expected[("FIX", None)]
    assert check["xml_txt_rows"] == expected[("XML_TXT", None)]


def test_fix_extract_tags_first_and_last(spark, tables):
    folder, rows = tables
    for last, query in ((False, fix_q.fix_extract_tags), (True, fix_q.fix_extract_tags_last)):
        want = Counter((r["guid"], *model.fix_tags(r["text"], last)) for r in good_fix(rows))
        got = Counter(tuple(x) for x in query(spark, folder).drop("received_at").collect())
        assert got == want


def test_fix_fields(spark, tables):
    folder, rows = tables
    want = Counter((r["guid"], *f) for r in good_fix(rows) for f in model.fix_fields(r["text"]))
    got = fix_q.fix_fields(spark, folder).select("id", "pos", "section", "tag", "occurrence", "value").collect()
    assert Counter(tuple(x) for x in got) == want


def test_fix_validate(spark, tables):
    folder, rows = tables
    fix_rows = [r for r in rows if r["text"] is not None and r["format"] == "FIX"]
    want = Counter()
    for r in fix_rows:
        ok = model.fix_well_formed(r["text"])
        flags = model.fix_checks(r["text"]) if ok else (None, None)
        want[(r["guid"], ok, *flags)] += 1
    got = fix_q.fix_validate(spark, folder).select("id", "well_formed", "checksum_ok", "length_ok").collect()
    assert Counter(tuple(x) for x in got) == want


def test_normalize_fix_strict_is_subset(spark, tables):
    folder, rows = tables
    strict = [r for r in good_fix(rows) if all(model.fix_checks(r["text"]))]
    got = fix_q.normalize_fix_strict(spark, folder).select("id").collect()
    assert Counter(r["id"] for r in got) == Counter(r["guid"] for r in strict)


def test_stv_to_xml_and_normalize_txt(spark, tables):
    folder, rows = tables
    want = Counter((r["guid"], model.stv_xml(r["text"])) for r in accepted_txt(rows))
    got = stv_q.stv_to_xml(spark, folder).select("id", "xml_message").collect()
    assert Counter(tuple(x) for x in got) == want
    norm = stv_q.normalize_txt(spark, folder).select("id", "tradeId", "contentType", "raw_message").collect()
    assert Counter(tuple(x) for x in norm) == Counter((r["guid"], r["guid"], "RAW", r["text"]) for r in accepted_txt(rows))


def test_stv_entries(spark, tables):
    folder, rows = tables
    want = Counter()
    for r in rows:
        if r["text"] is not None and r["format"] == "TXT":
            entries = model.stv_entries(r["text"])
            for e in entries or []:
                want[(r["guid"], *e)] += 1
    got = stv_q.stv_entries(spark, folder).drop("received_at").collect()
    assert Counter(tuple(x) for x in got) == want


def test_stv_properties_arrays_objects(spark, tables):
    folder, rows = tables
    props, full, arrays, objects = Counter(), Counter(), Counter(), Counter()
    for r in accepted_txt(rows):
        entries = model.stv_entries(r["text"])
        kept = [e for e in entries if e[1] == "property" and e[4] is not None]
        for i, e in enumerate(kept, 1):
            props[(r["guid"], i, e[2], model.jtrim(e[4]))] += 1
        kept_full = [e for e in entries if e[1] == "property" and e[5] not in (None, "")]
        for i, e in enumerate(kept_full, 1):
            full[(r["guid"], i, e[2], model.jtrim(e[5]))] += 1
        seen = Counter()
        last = {}
        for e in entries:
            if e[1] == "array":
                seen[e[2]] += 1
                arrays[(r["guid"], e[2], seen[e[2]], model.jtrim(e[4]))] += 1
            elif e[1] == "object":
                last[(e[2], e[3])] = e[4]
        for (name, member), v in last.items():
            objects[(r["guid"], name, member, model.jtrim(v))] += 1

    def got(df):
        return Counter(tuple(x) for x in df.drop("received_at").collect())

    assert got(stv_q.stv_properties(spark, folder)) == props
    assert got(stv_q.stv_properties_full_values(spark, folder)) == full
    assert got(stv_q.stv_arrays(spark, folder)) == arrays
    assert got(stv_q.stv_objects(spark, folder)) == objects


def test_republish_values(spark, tables):
    folder, rows = tables
    want = Counter()
    for r in accepted_txt(rows):
        want[(r["guid"], model.stv_xml(r["text"]))] += 1
    for r in rows:
        if r["text"] is not None and r["format"] == "XML":
            want[(r["guid"], r["text"])] += 1
    got = sink_q.republish_payloads(spark, folder).collect()
    non_fix = Counter((x["id"], x["value"]) for x in got if not x["value"].startswith("<message><header>"))
    assert non_fix == want
    assert sum(1 for x in got if x["value"].startswith("<message><header>")) == len(good_fix(rows))


def test_outcomes_by_source_file(spark, tables):
    folder, rows = tables
    want = Counter()
    for r in rows:
        want[(r["filename"], model.outcome(r["type"], r["raw_message"])[0])] += 1
    got = Counter()
    for r in env_q.outcomes_by_source_file(spark, folder).collect():
        for kind, col in (("FIX", "fix_rows"), ("XML_TXT", "xml_txt_rows"), ("DEAD", "dead_rows")):
            if r[col]:
                got[(r["filename"], kind)] += r[col]
        assert r["envelopes"] == r["fix_rows"] + r["xml_txt_rows"] + r["dead_rows"]
    assert got == want


def test_fix_integrity_by_sender(spark, tables):
    folder, rows = tables
    want = Counter()
    for r in good_fix(rows):
        sender = model.fix_tags(r["text"])[1]
        checksum, length = model.fix_checks(r["text"])
        want[(sender, "messages")] += 1
        want[(sender, "bad_checksum")] += int(not checksum)
        want[(sender, "bad_length")] += int(not length)
    got = Counter()
    for r in fix_q.fix_integrity_by_sender(spark, folder).collect():
        for col in ("messages", "bad_checksum", "bad_length"):
            got[(r["tag49"], col)] += r[col]
    assert +got == +want


def test_index_documents(spark, tables):
    import json

    folder, rows = tables
    want = Counter()
    for r in good_fix(rows):
        doc = dict(zip(["id"] + [f"tag{t}" for t in model.TAGS], [r["guid"], *model.fix_tags(r["text"])]))
        want[("fix", r["guid"], json.dumps(doc, sort_keys=True))] += 1
    for r in rows:
        if r["text"] is None or r["format"] not in ("TXT", "XML"):
            continue
        if r["format"] == "TXT" and model.stv_xml(r["text"]) is None:
            continue
        doc = {
            "tradeId": r["guid"], "sourceId": r["filename"], "contentType": "RAW" if r["format"] == "TXT" else "XML",
            "id": r["guid"], "effectiveDate": r["effective_date"], "terminationDate": r["termination_date"],
        }
        want[("xml_txt", r["guid"], json.dumps(doc, sort_keys=True))] += 1
    got = Counter(
        (x["index_name"], x["id"], json.dumps(json.loads(x["doc"]), sort_keys=True))
        for x in sink_q.index_documents(spark, folder).collect()
    )
    assert got == want


def test_latency_quantiles_within_rank_error(spark, tables):
    import math
    from collections import defaultdict

    folder, _ = tables
    from tradewire.plans.tables import parsed_envelopes

    delays = defaultdict(list)
    for r in fix_q.delays(parsed_envelopes(spark, folder)).select("tag49", "delay").collect():
        delays[r["tag49"]].append(r["delay"])
    for row in fix_q.fix_latency_quantiles_approx(spark, folder).collect():
        values = sorted(delays[row["tag49"]])
        n = len(values)
        assert row["messages"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
