"""Loading the landed tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tradewire.operators.normalize import parse_envelopes
from tradewire.schemas import (
    ARCHIVE_LINES_SCHEMA,
    BARE_TEXT_SCHEMA,
    INDEX_SNAPSHOT_SCHEMA,
    KAFKA_SCHEMA,
    RAW_ARCHIVE_SCHEMA,
)
from tradewire.sources.kafka import read_kafka_records
from tradewire.sources.landing import read_envelopes

SCHEMAS = {
    "kafka_records": KAFKA_SCHEMA,
    "bare_messages": BARE_TEXT_SCHEMA,
    "archive_lines": ARCHIVE_LINES_SCHEMA,
    "raw_archive": RAW_ARCHIVE_SCHEMA,
    "index_snapshot": INDEX_SNAPSHOT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal rows over ``spark.tradewire.parsePartitions`` tasks before parsing.

    Off unless set: rows are parsed where they are read.  It helps where a small
    file, read by a single task, takes long to parse."""
    partitions = int(spark.conf.get("spark.tradewire.parsePartitions", "0"))
    return df.repartition(partitions) if partitions else df


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(tables_dir, "envelopes"))


def parsed_envelopes(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return parse_envelopes(spread(spark, envelopes(spark, tables_dir)), strict=strict)


def kafka_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_kafka_records(spark, path=table_path(tables_dir, "kafka_records"), streaming=False)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
