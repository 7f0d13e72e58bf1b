"""Envelopes from the landing table, bare payloads, and the union of input paths."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.schemas import BARE_TEXT_SCHEMA, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tradewire.session import stream_path
from tradewire.functions.text import sha256_hex, utf8_text


def read_envelopes(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int = 16) -> DataFrame:
    """Queued map messages with the declared eight-column schema, never inferred.

    In streaming mode the folder is read as files land, at most
    ``max_files_per_trigger`` files per micro-batch (back-pressure).
    """
    if streaming:
        return (
            spark.readStream.schema(ENVELOPE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_path(spark, path))
        )
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_bare_text(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Payloads that arrive as files without an envelope: one whole file per message.

    An empty file is an empty message, not a missing one.  Spark's file sources list
    zero-byte files but give no rows for them, so the batch read adds a row for each.
    The streaming read skips them."""
    if streaming:
        return spark.readStream.schema(BARE_TEXT_SCHEMA).text(folder, wholetext=True)
    files = spark.read.format("binaryFile").load(folder)
    empty = len(files._jdf.inputFiles()) - files.count()  # counted in place: no path is fetched
    # A task reads some thirty files; rebalancing joins their messages to fuller partitions.
    messages = files.select("content").hint("rebalance").select(utf8_text(F.col("content")).alias("value"))
    return messages.union(spark.range(empty).select(F.lit("").alias("value")))


def wrap_text_messages(bare: DataFrame, message_type: str, received_at: Column = None, path: Column = None) -> DataFrame:
    """Give each bare payload an envelope: guid = SHA-256 of its UTF-8 bytes, the
    caller's type, the text as bytes, and no filename or dates."""
    value = F.col("value")
    return bare.select(
        sha256_hex(value).alias("guid"),
        F.lit(None).cast("string").alias("filename"),
        F.lit(message_type).alias("type"),
        F.encode(value, "UTF-8").alias("raw_message"),
        F.lit(None).cast("string").alias("effective_date"),
        F.lit(None).cast("string").alias("termination_date"),
        (received_at if received_at is not None else F.current_timestamp()).alias("received_at"),
        (path if path is not None else F.lit(None)).cast("int").alias("path"),
    )


def union_paths(sources: dict) -> DataFrame:
    """Combine up to six input paths into one envelope stream.  ``sources`` maps a
    path number to its DataFrame; each row is tagged with the number of its
    source.  Duplicates across paths are kept."""
    if not 1 <= len(sources) <= 6:
        raise ValueError("between one and six input paths")
    tagged = [
        df.select(*[c for c in ENVELOPE_COLUMNS if c != "path"]).withColumn("path", F.lit(int(n)))
        for n, df in sorted(sources.items())
    ]
    return reduce(lambda a, b: a.unionByName(b), tagged)
