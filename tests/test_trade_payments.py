"""The payment calendar against the plain-Python message rules."""

import datetime
import re
from decimal import Decimal

import pytest

from tests import model
from tradewire.plans.stv_queries import trade_payments
from tradewire.schemas import ENVELOPE_SCHEMA


def payments(rows):
    latest = {}
    for r in rows:
        _, text = model.decode(r["type"], r["raw_message"])
        if text is None or model.route(r["type"]) != "TXT" or model.stv_xml(text) is None:
            continue
        entries, legs, found = model.stv_entries(text), {}, {}
        for (_, kind, name, _, value, _), line in zip(entries, model.stv_lines(text)):
            value = None if value is None else model.jtrim(value)
            if kind == "property" and value is not None:
                found[name] = value
            key = re.fullmatch(r"(Amount|PayDate)\[([0-9]{1,9})\]", line[line.find("{") + 1 : line.find("}")])
            if key:
                legs.setdefault(int(key[2]), {})[key[1]] = value
        if found.get("TradeId"):
            version = (r["received_at"], text, found.get("Counterparty"), found.get("Status"), legs)
            latest[found["TradeId"]] = max(latest.get(found["TradeId"], version), version, key=lambda v: v[:2])
    for trade, (_, _, counterparty, status, legs) in latest.items():
        for leg, fields in legs.items():
            amount, date = fields.get("Amount") or "", fields.get("PayDate") or ""
            try:
                date = datetime.date.fromisoformat(date) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) else None
            except ValueError:
                date = None
            yield trade, leg, counterparty, status, date, Decimal(amount) if re.fullmatch(r"-?[0-9]{1,30}(\.[0-9]{1,2})?", amount) else None


def comparable(rows):
    return sorted(map(repr, (tuple(r)[:5] + (None if r[5] is None else r[5].quantize(Decimal("0.01")),) for r in rows)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payments_match_the_rules(spark, data_dir, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/{folder}/envelopes.parquet").collect()]
    want = comparable(payments(rows))
    assert want and comparable(trade_payments(spark, f"{data_dir}/{folder}").collect()) == want


def test_odd_legs(spark, scratch):
    # A made-up message: legs out of order, numbers with zeros, repeated and unreadable values.
    text = "{TradeId}=T1\n{Amount[02]}=5\n{Amount[2]}=7.5\n{PayDate[2]}=2026-02-30\n{PayDate[1]}= 2026-02-03 \n{Amount[1]}=1,000\n{Amount[x]}=3\n{Amount[3]}=none"
    row = ("g", "f", "TXT", bytearray(text.encode()), None, None, datetime.datetime(2026, 3, 2), 1)
    spark.createDataFrame([row], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/envelopes.parquet")
    got = comparable(trade_payments(spark, scratch).collect())
    assert got == comparable([("T1", 1, None, None, datetime.date(2026, 2, 3), None), ("T1", 2, None, None, None, Decimal("7.5")), ("T1", 3, None, None, None, None)])
