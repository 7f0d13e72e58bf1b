"""Packing the text archive's many small files into full ones.

Every run writes a whole new version of the archive beside the old one and then a
line that declares it complete.  Readers take the latest complete version, so a run
that stops half-way changes nothing, and its folder is replaced by the next run.
Old versions are kept until you remove them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.operators.sinks import ARCHIVE_MAX_RECORDS
from tradewire.session import path_exists

_IN_PARTITION = (1 << 33) - 1  # the bits of monotonically_increasing_id that count a partition's rows


def complete_version(spark: SparkSession, base: str) -> int:
    """The latest complete version under ``base``; 0 when there is none."""
    if not path_exists(spark, f"{base}/complete"):
        return 0
    return spark.read.schema("version long").json(f"{base}/complete").agg(F.max("version")).first()[0] or 0


def numbered_files(lines: DataFrame, max_records: int) -> DataFrame:
    """(value, file) for stored rows (value, slice, place): the first ``max_records``
    lines belong to file 0, and so on.  Only one count per slice is gathered."""
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("slice").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    file = F.floor((F.col("start") + F.col("place")) / F.lit(max_records))
    return lines.join(F.broadcast(starts), "slice").select("value", file.alias("file"))


def pack_archive(lines: DataFrame, base: str, max_records: int = ARCHIVE_MAX_RECORDS) -> int:
    """Write the lines of ``(stream, line)`` as a new version under ``base`` with as few
    files per stream as ``max_records`` lines a file allow; returns the version.

    Repeated, empty and cut-off lines stay as they are; only line breaks inside a line
    are left out.  Lines cross the network once, to the file they belong to."""
    spark = lines.sparkSession
    version = complete_version(spark, base) + 1
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION))
    for (stream,) in lines.select("stream").distinct().collect():  # one row per archive folder
        staged = f"{base}/staged/version={version}/stream={stream}"
        of_stream = lines.where(F.col("stream") == stream).select(F.translate("line", "\r\n", "").alias("value"))
        # Stored once, so that every reader sees the same rows at the same places.
        of_stream.select("value", F.spark_partition_id().alias("slice"), place.alias("place")).write.mode("overwrite").parquet(staged)
        files = numbered_files(spark.read.schema("value string, slice int, place long").parquet(staged), max_records)
        # In file order within a task, only the stream's last file can end before it is full.
        in_order = files.repartition("file").sortWithinPartitions("file").select("value")
        in_order.write.mode("overwrite").option("maxRecordsPerFile", max_records).text(f"{base}/version={version}/stream={stream}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").json(f"{base}/complete")
    return version


def read_packed_archive(spark: SparkSession, base: str) -> DataFrame:
    """(stream, file_name, line) of the latest complete version."""
    packed = f"{base}/version={complete_version(spark, base)}"
    if not path_exists(spark, packed):  # the archive had no lines
        return spark.createDataFrame([], "stream string, file_name string, line string")
    return spark.read.text(packed).select(F.col("stream").cast("string"), F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
