"""Reports over the input topic's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.plans.tables import kafka_records, table_path
from tradewire.session import run_dir
from tradewire.streaming.ingest import land_stream
from tradewire.sources import kafka


# Reference SQL (DuckDB dialect): the topic's records, unchanged.
READ_KAFKA_RECORDS_SQL = "SELECT * FROM kafka_records"


def read_kafka_records(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Consume the topic from the earliest offset into a landed table, saving
    the consumed offsets in the stream's checkpoint so a restart resumes where
    it stopped; returns the records, unchanged, in the broker's layout."""
    work = output or run_dir(spark, "read_kafka_records")
    records = kafka.read_kafka_records(spark, path=table_path(tables_dir, "kafka_records"), streaming=True)
    land_stream(records, f"{work}/records", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/records").drop("batch_id")


def split_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record split into guid, filename, type and payload (exactly four parts)."""
    return kafka.split_envelopes(kafka_records(spark, tables_dir)).select(
        "topic", "partition", "offset", "guid", "filename", "type", "payload",
        "effective_date", "termination_date", "ok",
    )


def kafka_repeated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered at more than one offset (producer retries), byte for byte.

    Records are grouped by the SHA-256 of their value, so the shuffle moves a
    64-character key, not the payload; the guid is derived before grouping and
    is the same for every copy of a value."""
    records = kafka_records(spark, tables_dir)
    keyed = records.select(
        F.sha2(F.col("value"), 256).alias("value_sha256"),
        kafka.record_guid(F.col("value")).alias("guid"),
        "partition",
        "timestamp",
    )
    repeated = keyed.groupBy("value_sha256").agg(
        F.first("guid").alias("guid"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return repeated.filter(F.col("copies") >= 2)
