"""Structured Streaming jobs: continuous normalization, the full pipeline with
all sinks and arrival-time metrics.

Every job is a file or Kafka stream with a checkpoint and a ``foreachBatch``
writer.  Each micro-batch replaces its own ``batch_id=N`` folders, so a batch
retried after a failure rewrites the same files, and a restart resumes from
the checkpoint without reprocessing committed batches.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.operators import sinks
from tradewire.operators.normalize import decode_envelopes, dead_letter_rows, parse_envelopes
from tradewire.plans.fix_queries import extract_tags
from tradewire.plans.tables import spread
from tradewire.sources.kafka import records_as_messages


def start(stream: DataFrame, process, checkpoint: str, interval: str = ""):
    """Start running ``process(batch_df, batch_id)`` on every micro-batch: until the
    source has nothing new, or with an ``interval`` such as ``10 seconds`` for as
    long as the query is left running."""

    def spread_then_process(batch: DataFrame, batch_id: int) -> None:
        process(spread(batch.sparkSession, batch), batch_id)

    writer = stream.writeStream.foreachBatch(spread_then_process).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def run_to_end(stream: DataFrame, process, checkpoint: str):
    """Process what the source has (``availableNow``), then return the finished query."""
    query = start(stream, process, checkpoint)
    query.awaitTermination()
    return query


def run_until(stop_requested, queries: list, poll_seconds: float = 1.0) -> None:
    """Keep running queries until ``stop_requested()`` is true, then let each finish
    the micro-batch it is at and stop it.

    A query that fails ends the others in the same way, and its error is raised.
    Should a micro-batch begin just before the stop, it is run again after a restart
    and replaces what it wrote."""
    try:
        while all(query.isActive for query in queries) and not stop_requested():
            time.sleep(poll_seconds)
    finally:
        for query in queries:
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(poll_seconds / 10)
            query.stop()
    for query in queries:
        if query.exception():
            raise query.exception()


def ingest_envelope_stream(stream: DataFrame, out_dir: str, checkpoint: str, strict: bool = False):
    """Normalize landed envelopes as they arrive into the FIX, XML_TXT,
    dead-letter and outcome tables under ``out_dir``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.ingest_batch(decode_envelopes(batch), out_dir, batch_id, strict)

    return run_to_end(stream, process, checkpoint)


def ingest_kafka_stream(records: DataFrame, out_dir: str, checkpoint: str):
    """Normalize topic records as they arrive; the outcome table keeps each
    record's topic, partition and offset.  Offsets are saved in the checkpoint."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.ingest_batch(records_as_messages(batch), out_dir, batch_id, keep=("topic", "partition", "offset"))

    return run_to_end(records, process, checkpoint)


def run_pipeline(stream: DataFrame, out_dir: str, checkpoint: str, normalize: bool = True, sinks_on=sinks.SINKS,
                 archive_raw: bool = False, inline_raw: bool = False, max_records: int = sinks.ARCHIVE_MAX_RECORDS,
                 bulk_size: int = sinks.INDEX_BULK_SIZE, republish_target: dict = None, kafka_input: bool = False,
                 existing_raw: DataFrame = None, interval: str = ""):
    """The full pipeline: each micro-batch is normalized once and feeds the
    enabled sinks (republish, archive, index) and the dead letters.  It ends with
    the input, or with an ``interval`` goes on until the returned query is stopped
    (see ``run_until``).  ``existing_raw`` is the raw archive as stored before."""
    def process(batch: DataFrame, batch_id: int) -> None:
        messages = records_as_messages(batch) if kafka_input else decode_envelopes(batch)
        sinks.feed_sinks(
            messages, out_dir, batch_id, normalize=normalize, sinks=sinks_on, archive_raw=archive_raw,
            inline_raw=inline_raw, max_records=max_records, bulk_size=bulk_size, republish_target=republish_target,
            existing_raw=existing_raw,
        )

    return start(stream, process, checkpoint, interval) if interval else run_to_end(stream, process, checkpoint)


def land_stream(stream: DataFrame, table: str, checkpoint: str):
    """Copy a stream into a landed table, one folder per micro-batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)

    return run_to_end(stream, process, checkpoint)


def windowed_partials(stream: DataFrame, table: str, checkpoint: str, aggregate):
    """Aggregate every micro-batch on its own with ``aggregate(batch)`` and keep
    the partial results per batch.  A late row simply adds to its own window
    in a later batch: no watermark drops it and no state grows without bound.
    The final answer re-aggregates the partials."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(aggregate(batch), table, batch_id)

    return run_to_end(stream, process, checkpoint)


def throughput_partials(batch: DataFrame) -> DataFrame:
    start = F.window("received_at", "1 minute").start
    return batch.groupBy(start.alias("window_start"), "path").agg(F.count(F.lit(1)).alias("messages"))


def throughput_totals(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("window_start", "path").agg(F.sum("messages").cast("long").alias("messages"))
    return totals.withColumn("per_second", F.col("messages") / F.lit(60.0))


def dead_letter_partials(batch: DataFrame) -> DataFrame:
    dead = dead_letter_rows(parse_envelopes(batch))
    start = F.window("received_at", "5 minutes").start
    return dead.groupBy(start.alias("window_start"), "stage", "guid").agg(F.count(F.lit(1)).alias("dead"))


def dead_letter_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "stage").agg(
        F.sum("dead").cast("long").alias("dead"), F.countDistinct("guid").alias("guids")
    )


def sender_partials(batch: DataFrame, lg_config_k: int = 12) -> DataFrame:
    tags = extract_tags(parse_envelopes(batch))
    start = F.window("received_at", "1 hour").start
    sender = F.when(F.col("tag49") != "", F.col("tag49"))
    return tags.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(sender, lg_config_k).alias("sketch")
    )


def sender_totals(partials: DataFrame) -> DataFrame:
    """Hourly messages and approximate distinct senders: the per-batch HLL
    sketches merge into one sketch per window."""
    merged = partials.groupBy("window_start").agg(
        F.sum("messages").cast("long").alias("messages"), F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select("window_start", "messages", F.hll_sketch_estimate("sketch").alias("senders"))
