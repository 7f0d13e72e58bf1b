"""The input topic: byte records in the broker's layout, and their envelope parts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions.text import drop_trailing_empty, utf8_text
from tradewire.schemas import KAFKA_SCHEMA
from tradewire.session import stream_path

RECORD_DELIMITER = "::::::"


def read_kafka_records(spark: SparkSession, options: dict = None, path: str = None, streaming: bool = True,
                       max_files_per_trigger: int = 16) -> DataFrame:
    """Consume the topic from the earliest offset.

    With ``kafka.bootstrap.servers`` in ``options`` this is Spark's Kafka source
    (offsets resume from the query checkpoint).  Otherwise ``path`` holds
    records exported in the same seven-column layout and is read as files.
    """
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("failOnDataLoss", "true")
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**options).load().select(*KAFKA_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("give kafka.bootstrap.servers or a path of exported records")
    if streaming:
        return (
            spark.readStream.schema(KAFKA_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_path(spark, path))
        )
    return spark.read.schema(KAFKA_SCHEMA).parquet(path)


def record_parts(value) -> Column:
    """The parts of a record value: UTF-8 text split on '::::::', empty parts at
    the end dropped."""
    return drop_trailing_empty(F.split(utf8_text(value), RECORD_DELIMITER, -1))


def record_guid(value) -> Column:
    """The guid of a record value, or null when it does not split into four parts."""
    parts = record_parts(value)
    return F.when(F.size(parts) == 4, F.get(parts, 0))


def split_envelopes(records: DataFrame) -> DataFrame:
    """Split each record value on '::::::' into guid, filename, type and payload.

    Empty parts at the end are dropped first; exactly four parts are accepted.
    Payloads are never gunzipped and the dates are always null.
    """
    parts = record_parts(F.col("value"))
    df = records.withColumn("_parts", parts).withColumn("ok", F.coalesce(F.size("_parts") == 4, F.lit(False)))

    def part(i):
        return F.when(F.col("ok"), F.get(F.col("_parts"), i))

    return df.select(
        "topic", "partition", "offset",
        part(0).alias("guid"), part(1).alias("filename"), part(2).alias("type"), part(3).alias("payload"),
        F.lit(None).cast("string").alias("effective_date"),
        F.lit(None).cast("string").alias("termination_date"),
        "ok", "key", "timestamp", *[c for c in records.columns if c.startswith("_")],
    )


def records_as_messages(records: DataFrame) -> DataFrame:
    """Topic records as messages ready for normalization: the split payload is
    the message text (never gunzipped), dates are null, the broker time is the
    arrival time.  Records that do not split into four parts carry the stage
    'split' and their value bytes, for the dead letters."""
    split = split_envelopes(records.withColumn("_value", F.col("value")))
    return split.select(
        "guid", "filename", "type", F.col("_value").alias("raw_message"), "effective_date", "termination_date",
        F.col("timestamp").alias("received_at"), F.lit(None).cast("int").alias("path"),
        F.coalesce(F.col("type").startswith("COMP_"), F.lit(False)).alias("compressed"),
        F.col("payload").alias("text"),
        F.lit("split").alias("decode_stage"),
        F.when(~F.col("ok"), F.lit("record does not split into exactly four parts")).alias("decode_reason"),
        "topic", "partition", "offset", "timestamp",
    )
