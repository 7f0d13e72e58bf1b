"""Redelivery-safe ingest with bounded reads.

The stream lands in slices of arrival time, each as long as the horizon.  A
delivery can then only be dropped because of one kept in its own slice or in the
slice before, so a slice is decided from its own rows and the times kept in the one
before: older slices are never read again.

Late rows change nothing but their own slice and, while the last kept times change,
the slices that follow.  Those are decided again, so the result is the same in
whatever order the rows arrive.

Under a job's folder, ``landed`` has all rows by slice and micro-batch, ``arrived`` says
which slices each micro-batch had rows for, ``kept`` has the rows kept by version and slice, and ``decided`` says which version of a slice counts
and up to which micro-batch it is decided.  A version counts only once ``decided``
names it, so a stop in between leaves the result before.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators.dedup import drop_redeliveries
from tradewire.operators.sinks import write_batch
from tradewire.session import path_exists
from tradewire.streaming.ingest import run_to_end

#: The most slices decided in one go, which bounds what a first load shuffles at once.
SLICES_AT_ONCE = 32
DECIDED = "slice long, step long, version long, upto long"


def land_in_slices(stream: DataFrame, work_dir: str, time: str, horizon_seconds: int) -> None:
    """Copy what the stream has into ``landed``; a retried micro-batch replaces its own rows."""
    at = F.floor(F.unix_micros(time) / (int(horizon_seconds) * 1_000_000))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("slice", F.coalesce(at, F.lit(0))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice", "batch_id").parquet(f"{work_dir}/landed")
        write_batch(rows.groupBy("slice").count(), f"{work_dir}/arrived", batch_id)

    run_to_end(stream, land, f"{work_dir}/checkpoint")


def _decided(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest entry of every slice."""
    if not path_exists(spark, f"{work_dir}/decided"):
        return spark.createDataFrame([], DECIDED)
    entries = spark.read.schema(DECIDED).parquet(f"{work_dir}/decided")
    return entries.groupBy("slice").agg(F.max(F.struct("step", "version", "upto")).alias("entry")).select("slice", "entry.*")


def _last_kept(rows: DataFrame, key: str, time: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(time).alias(time))


def _digest(last: DataFrame) -> tuple:
    return tuple(last.agg(F.count("*"), F.sum(F.xxhash64(*last.columns).cast("decimal(38,0)"))).first())


def decide_slices(spark: SparkSession, work_dir: str, schema, key: str, time: str, horizon_seconds: int) -> list[int]:
    """Apply the rule to every slice that got rows since it was last decided, and to
    those that depend on a changed one.  Returns the slices in the order decided."""
    partitioned = lambda *names: ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), *(f"{n} long" for n in names)])
    landed = spark.read.schema(partitioned("slice", "batch_id")).parquet(f"{work_dir}/landed")
    kept_path = f"{work_dir}/kept"
    arrived = spark.read.schema("slice long, batch_id long").parquet(f"{work_dir}/arrived")
    latest = {r["slice"]: r["latest"] for r in arrived.groupBy("slice").agg(F.max("batch_id").alias("latest")).collect()}
    entries = {r["slice"]: r for r in _decided(spark, work_dir).collect()}
    versions = {at: r["version"] for at, r in entries.items()}
    pending = {at for at, batch in latest.items() if at not in entries or entries[at]["upto"] < batch}
    step = max((r["step"] for r in entries.values()), default=0)
    order = []

    def kept_before(at: int) -> DataFrame:
        """The last kept times of a slice as decided so far."""
        if versions.get(at) is None:
            return spark.createDataFrame([], schema).select(key, time)
        rows = spark.read.schema(partitioned("version", "slice")).parquet(kept_path)
        return _last_kept(rows.where((F.col("version") == versions[at]) & (F.col("slice") == at)), key, time)

    while pending:
        run = [min(pending)]
        while run[-1] + 1 in pending and len(run) < SLICES_AT_ONCE:
            run.append(run[-1] + 1)
        step, following = step + 1, run[-1] + 1
        rows = landed.where(F.col("slice").between(run[0], run[-1])).drop("batch_id")
        kept = drop_redeliveries(rows, key, time, horizon_seconds, kept_before(run[0] - 1))
        kept.write.mode("overwrite").partitionBy("slice").parquet(f"{kept_path}/version={step}")
        new = [(at, step, step, latest[at]) for at in run]
        before = _digest(kept_before(run[-1])) if following in latest and following not in pending else None
        versions |= dict.fromkeys(run, step)
        pending -= set(run)
        if before and _digest(kept_before(run[-1])) != before:
            pending.add(following)
            new.append((following, step, versions.get(following), -1))  # to be decided again, also after a stop
        spark.createDataFrame(new, DECIDED).coalesce(1).write.mode("append").parquet(f"{work_dir}/decided")
        order += run
    return order


def replay_safe(spark: SparkSession, stream: DataFrame, work_dir: str, key: str, time: str, horizon_seconds: int = 24 * 3600) -> DataFrame:
    """Drop redeliveries (same ``key`` within the horizon after the last kept one, in
    ``time`` order) from a stream.  Called again with the same ``work_dir``, it takes
    in what is new and returns all rows kept so far."""
    land_in_slices(stream, work_dir, time, horizon_seconds)
    if not path_exists(spark, f"{work_dir}/arrived"):
        return spark.createDataFrame([], stream.schema)
    decide_slices(spark, work_dir, stream.schema, key, time, horizon_seconds)
    current = _decided(spark, work_dir).where("version is not null").select("version", "slice")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    kept = spark.read.schema(f"{fields}, version long, slice long").parquet(f"{work_dir}/kept")
    return kept.join(F.broadcast(current), ["version", "slice"]).select(stream.columns)
