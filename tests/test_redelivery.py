"""The redelivery rule over the landed envelopes against a sequential scan."""

import datetime
import glob
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from tradewire.operators.dedup import drop_redeliveries
from tradewire.plans.tables import envelopes
from tradewire.streaming import redelivery
from tradewire.streaming.redelivery import replay_safe

HORIZON = datetime.timedelta(hours=24)


def brute_force(rows):
    by_guid = defaultdict(set)
    kept = Counter()
    for r in rows:
        if r["guid"] is None:
            kept[(None, r["received_at"])] += 1
        else:
            by_guid[r["guid"]].add(r["received_at"])
    for guid, times in by_guid.items():
        last = None
        for t in sorted(times):
            if last is None or t > last + HORIZON:
                kept[(guid, t)] += 1
                last = t
    return kept


def test_matches_sequential_scan(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        rows = pq.read_table(f"{folder}/envelopes.parquet", columns=["guid", "received_at"]).to_pylist()
        want = brute_force(rows)
        got = drop_redeliveries(envelopes(spark, folder), "guid", "received_at", 24 * 3600).collect()
        utc = datetime.timezone.utc
        got_keys = Counter((r["guid"], r["received_at"].replace(tzinfo=utc)) for r in got)
        assert got_keys == want


def test_matches_sequential_scan_on_generated_histories(spark):
    from pyspark.sql import types as T

    rng = random.Random(7)
    utc = datetime.timezone.utc
    base = datetime.datetime(2026, 3, 1, tzinfo=utc)
    rows = []
    # One hot id: sparse weekly deliveries, dense bursts, gaps of exactly the
    # horizon and repeated times.
    t = base
    for _ in range(300):
        t += rng.choice([
            datetime.timedelta(days=7), datetime.timedelta(hours=1), HORIZON,
            HORIZON + datetime.timedelta(microseconds=1), datetime.timedelta(0),
            datetime.timedelta(hours=rng.randint(1, 60)),
        ])
        rows.append({"guid": "hot", "received_at": t})
    for i in range(200):
        for _ in range(rng.randint(1, 6)):
            rows.append({"guid": f"g{i}", "received_at": base + datetime.timedelta(minutes=rng.randint(0, 6000))})
    rows.append({"guid": "old", "received_at": datetime.datetime(1969, 12, 31, 12, tzinfo=utc)})
    rows.append({"guid": "old", "received_at": datetime.datetime(1970, 1, 1, 11, tzinfo=utc)})
    rows.append({"guid": "old", "received_at": datetime.datetime(1970, 1, 1, 13, tzinfo=utc)})
    rows.append({"guid": None, "received_at": base})
    rows.append({"guid": None, "received_at": base})

    schema = T.StructType([T.StructField("guid", T.StringType()), T.StructField("received_at", T.TimestampType())])
    df = spark.createDataFrame([(r["guid"], r["received_at"]) for r in rows], schema)
    kept = drop_redeliveries(df, "guid", "received_at", 24 * 3600).collect()
    got = Counter((r["guid"], r["received_at"].replace(tzinfo=utc)) for r in kept)
    assert got == brute_force(rows)


SCHEMA = "guid string, received_at timestamp, note string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/rows")


def kept_rows(spark, folder):
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/rows")
    found = replay_safe(spark, stream, f"{folder}/work", "guid", "received_at")
    return Counter((r["guid"], r["received_at"].replace(tzinfo=datetime.timezone.utc)) for r in found.collect())


def test_slices_give_the_same_in_any_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(redelivery, "SLICES_AT_ONCE", 3)
    rng = random.Random(3)
    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    # Made-up deliveries over ten days; the parts overlap, so most rows of the later ones are late.
    rows = [(rng.choice(["a", "b", "c", f"g{i % 40}", None]), base + datetime.timedelta(minutes=rng.randint(0, 14_400)), "x") for i in range(400)]
    want = brute_force([{"guid": g, "received_at": t} for g, t, _ in rows])
    for at in range(0, 400, 100):
        land(spark, scratch, rows[at : at + 100])
        got = kept_rows(spark, scratch)
        assert got == brute_force([{"guid": g, "received_at": t} for g, t, _ in rows[: at + 100]])
    assert got == want == kept_rows(spark, scratch)


def test_older_slices_are_not_read_again(spark, scratch):
    day = lambda n, hour=0: datetime.datetime(2026, 3, n, hour, tzinfo=datetime.timezone.utc)
    land(spark, scratch, [("a", day(1), "x"), ("a", day(1, 20), "x"), ("b", day(2, 5), "x"), ("c", day(3, 8), "x")])
    assert sum(kept_rows(spark, scratch).values()) == 3
    first = min(glob.glob(f"{scratch}/work/landed/slice=*"))
    for path in glob.glob(f"{first}/*/*.parquet"):
        with open(path, "r+b") as file:
            file.write(b"damaged on purpose, so reading it would fail")
    land(spark, scratch, [("c", day(4, 7), "x"), ("a", day(4, 9), "x")])
    assert kept_rows(spark, scratch) == Counter({("a", day(1)): 1, ("b", day(2, 5)): 1, ("c", day(3, 8)): 1, ("a", day(4, 9)): 1})


def test_long_chains_take_few_rounds(spark, monkeypatch):
    base = datetime.datetime(2026, 1, 1)
    rows = [("a", base + datetime.timedelta(hours=25 * i)) for i in range(300)] + [("b", base)]
    rounds = []
    empty = DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda self: rounds.append(1) or empty(self))
    assert drop_redeliveries(spark.createDataFrame(rows, "guid string, received_at timestamp"), "guid", "received_at").count() == 301
    assert len(rounds) <= 12
