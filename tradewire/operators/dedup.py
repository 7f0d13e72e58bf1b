"""Dropping redelivered messages: per id, keep the first delivery and drop each
later one that comes at most ``horizon`` after the last kept delivery.

Each decision depends on the last *kept* delivery, so no single window function
gives the rule.  Instead every delivery points to the first one of its id that is
more than the horizon later.  If a delivery is kept, so is the one it points to,
and no other in between.  Kept are thus the first delivery of an id and whatever
its pointers lead to, and following them with doubled strides finds ``n`` kept
deliveries in about ``log2(n)`` rounds.

Most ids have no delivery beyond the horizon of their first: those are decided by
a group-by alone.  For the others the pointers are found minute by minute, then
among the minutes of a day, then among days, so that a very hot id is spread over
many tasks.  Only ids and times are shuffled, and each round ends in a reliable
checkpoint in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000
#: Group widths for finding the next delivery: microseconds in a minute, then
#: minutes in a day; days are compared last.
WIDTHS = (MINUTE, 24 * 60)


def _first_after(points: DataFrame, probes: DataFrame, key: str, widths=WIDTHS) -> DataFrame:
    """``points(key, at, us)`` and ``probes(key, at, of)`` -> ``(key, of, next)``: for
    each probe the ``us`` of its id's first point with a greater ``at``, if any."""
    group = F.floor(F.col("at") / widths[0]) if widths else F.lit(0)
    both = points.select(key, "at", "us", F.lit(None).cast("long").alias("of")).union(probes.select(key, "at", F.lit(None).cast("long"), "of"))
    # From late to early; at equal times a probe comes before the point, so it doesn't find it.
    later = Window.partitionBy(key, "group").orderBy(F.desc("at"), F.desc_nulls_last("of")).rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("group", group).withColumn("next", F.min("us").over(later)).where("of is not null")
    if not widths:
        return found.where("next is not null").select(key, "of", "next")
    found = found.select(key, "group", "of", "next").checkpoint()
    groups = points.groupBy(key, group.alias("at")).agg(F.min("us").alias("us"))
    open_probes = found.where("next is null").select(key, F.col("group").alias("at"), "of")
    return found.where("next is not null").select(key, "of", "next").union(_first_after(groups, open_probes, key, widths[1:]))


def kept_deliveries(deliveries: DataFrame, key: str, time: str, horizon_seconds: int) -> DataFrame:
    """(key, time) of the deliveries the rule keeps; ``time`` is a TIMESTAMP
    column.  Null keys are not handled here; equal times count as one delivery."""
    span = int(horizon_seconds) * 1_000_000
    times = deliveries.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, F.unix_micros(time).alias("us"))
    ends = times.groupBy(key).agg(F.min("us").alias("us"), F.max("us").alias("last")).checkpoint()
    kept = ends.select(key, "us")
    long = ends.where(F.col("last") > F.col("us") + span).select(key)
    if not long.isEmpty():
        points = times.join(long, key, "left_semi").distinct().withColumn("at", F.col("us")).checkpoint()
        probes = points.select(key, (F.col("us") + span).alias("at"), F.col("us").alias("of"))
        strides = _first_after(points, probes, key).checkpoint()
        reached = kept.join(long, key, "left_semi")
        while True:
            new = reached.join(strides.withColumnRenamed("of", "us"), [key, "us"]).select(key, F.col("next").alias("us")).checkpoint()
            if new.isEmpty():
                break
            kept, reached = kept.union(new), reached.union(new).checkpoint()
            further = strides.select(key, F.col("of").alias("next"), F.col("next").alias("further"))
            strides = strides.join(further, [key, "next"]).select(key, "of", F.col("further").alias("next")).checkpoint()
    return kept.select(key, F.timestamp_micros("us").alias(time))


def drop_redeliveries(rows: DataFrame, key: str, time: str, horizon_seconds: int = 24 * 3600, carried: DataFrame = None) -> DataFrame:
    """The rows the rule keeps, with all their columns.  Rows without a key or time
    are all kept; of several rows with the same key and time one is kept.
    ``carried(key, time)`` holds deliveries kept earlier, at most one per key, whose
    horizon still counts."""
    keyed = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    others = rows.where(F.col(key).isNull() | F.col(time).isNull())
    if carried is not None:
        before = carried.select(key, F.col(time).alias("_carried"))
        beyond = F.unix_micros(time) > F.unix_micros("_carried") + int(horizon_seconds) * 1_000_000
        keyed = keyed.join(before, key, "left").where(F.col("_carried").isNull() | beyond).select(rows.columns)
    kept = kept_deliveries(keyed, key, time, horizon_seconds)
    return keyed.dropDuplicates([key, time]).join(kept, [key, time], "left_semi").select(rows.columns).unionByName(others)
