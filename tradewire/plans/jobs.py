"""Jobs that write: ingestion into the FIX, XML_TXT and dead-letter tables,
the republish outbox and topic, the rolling archive, raw copies, index bulk
files and index upserts, plus the streaming pipeline and its metrics.

Each job function takes ``(spark, tables_dir)`` and returns what it wrote, read
back.  ``output`` names the job's own folder for tables and checkpoints.  Called
again with the same folder, a streaming job goes on where it stopped and a batch
job replaces what it wrote before.  Without it, each call starts afresh in a new
folder inside the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators import archive, index, sinks
from tradewire.operators.normalize import decode_envelopes, fix_records, xml_txt_records
from tradewire.plans.envelope_queries import path_sources
from tradewire.plans.tables import envelopes, parsed_envelopes, spread, table, table_path
from tradewire.schemas import ENVELOPE_COLUMNS, OUTCOME_COLUMNS, XML_TXT_RECORD_COLUMNS
from tradewire.schemas import RAW_ARCHIVE_SCHEMA
from tradewire.session import run_dir
from tradewire.sources.kafka import read_kafka_records
from tradewire.sources.landing import read_bare_text, read_envelopes, union_paths, wrap_text_messages
from tradewire.streaming import ingest as streaming
from tradewire.streaming.redelivery import replay_safe


# Reference SQL (DuckDB dialect): messages per path and arrival minute, over
# every landed row.
THROUGHPUT_BY_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 1 minute, received_at) AS window_start, path,
       count(*) AS messages, count(*) / 60.0 AS per_second
FROM envelopes GROUP BY ALL
"""


def ingest_landing_batch(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Normalize the landed envelopes into the FIX, XML_TXT and dead-letter
    tables; returns each input row's outcome."""
    out = output or run_dir(spark, "ingest_landing_batch")
    sinks.ingest_batch(decode_envelopes(spread(spark, envelopes(spark, tables_dir))), out)
    return sinks.read_tables(spark, out, "OUTCOMES").select(*OUTCOME_COLUMNS)


def ingest_landing_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 16, output: str = "") -> DataFrame:
    """The same normalization run as a file stream with a checkpoint."""
    out = output or run_dir(spark, "ingest_landing_stream")
    stream = read_envelopes(spark, table_path(tables_dir, "envelopes"), streaming=True,
                            max_files_per_trigger=max_files_per_trigger)
    streaming.ingest_envelope_stream(stream, out, f"{out}/_checkpoint")
    return sinks.read_tables(spark, out, "OUTCOMES").select(*OUTCOME_COLUMNS)


def ingest_kafka_topic(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Consume the topic from the earliest offset, split and normalize each
    record; returns each record's outcome."""
    out = output or run_dir(spark, "ingest_kafka_topic")
    records = read_kafka_records(spark, path=table_path(tables_dir, "kafka_records"), streaming=True)
    streaming.ingest_kafka_stream(records, out, f"{out}/_checkpoint")
    return sinks.read_tables(spark, out, "OUTCOMES").select(
        "topic", "partition", "offset", "guid", "outcome", "content_type"
    )


def ingest_bare_text(spark: SparkSession, folder: str, message_type: str = "XML", output: str = "") -> DataFrame:
    """Ingest a folder of bare payload files (one message per file) as
    ``message_type`` envelopes with content-hash guids; returns the XML_TXT
    records written."""
    out = output or run_dir(spark, "ingest_bare_text")
    env = wrap_text_messages(read_bare_text(spark, folder), message_type)
    sinks.ingest_batch(decode_envelopes(env), out)
    return sinks.read_tables(spark, out, "XML_TXT").select(*XML_TXT_RECORD_COLUMNS)


def ingest_all_paths(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """All six input paths through one normalization into shared tables; returns
    what each path produced."""
    out = output or run_dir(spark, "ingest_all_paths")
    combined = union_paths(path_sources(spark, tables_dir))
    sinks.ingest_batch(decode_envelopes(spread(spark, combined)), out)
    outcomes = sinks.read_tables(spark, out, "OUTCOMES")
    return outcomes.groupBy("path").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("outcome") == "FIX", 1)).alias("fix_rows"),
        F.count(F.when(F.col("outcome") == "XML_TXT", 1)).alias("xml_txt_rows"),
        F.count(F.when(F.col("outcome") == "DEAD", 1)).alias("dead_rows"),
    )


def _feed(spark: SparkSession, tables_dir: str, job: str, output: str = "", **settings) -> str:
    out = output or run_dir(spark, job)
    sinks.feed_sinks(decode_envelopes(spread(spark, envelopes(spark, tables_dir))), out, **settings)
    return out


def republish_to_outbox(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Republish every normalized record to the outbox table; returns the outbox."""
    out = _feed(spark, tables_dir, "republish_to_outbox", output, sinks=("republish",))
    return sinks.read_tables(spark, out, "outbox").select("value")


def republish_by_path(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Republish every normalized record to the outbox of the path it came in on;
    returns all outboxes as (path, value).  Called again with the same ``output``,
    it replaces the outboxes of the paths that still have records."""
    out = _feed(spark, tables_dir, "republish_by_path", output, sinks=("republish_by_path",))
    return spark.read.schema("value string, path int").parquet(f"{out}/outboxes").select("path", "value")


def republish_kafka_topic(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Normalize the input topic and send each record's republish text, unkeyed,
    to the output topic (here its file export); returns what was sent."""
    out = output or run_dir(spark, "republish_kafka_topic")
    records = read_kafka_records(spark, path=table_path(tables_dir, "kafka_records"), streaming=True)
    streaming.run_pipeline(records, out, f"{out}/_checkpoint", sinks_on=("republish",),
                           republish_target={"path": f"{out}/topic"}, kafka_input=True)
    return sinks.read_tables(spark, out, "topic").select("key", "value")


def archive_rolling_files(spark: SparkSession, tables_dir: str, max_records: int = sinks.ARCHIVE_MAX_RECORDS, output: str = "") -> DataFrame:
    """Write the archive lines of both streams as rolling text files; returns
    the archive read back, one row per line."""
    out = _feed(spark, tables_dir, "archive_rolling_files", output, sinks=("archive",), max_records=max_records)
    return sinks.read_rolling_archive(spark, f"{out}/archive")


def archive_raw_copies(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Append a full copy of every normalized message to the raw archive,
    numbering names after the copies already stored; returns the new copies."""
    out = output or run_dir(spark, "archive_raw_copies")
    p = parsed_envelopes(spark, tables_dir)
    extra = (F.col("received_at"),)
    copies = archive.raw_copies(fix_records(p, extra, with_xml=False), xml_txt_records(p, extra))
    stored = table(spark, tables_dir, "raw_archive")
    sinks.append_raw_copies(copies, stored, f"{out}/raw_archive")
    return spark.read.schema(RAW_ARCHIVE_SCHEMA).parquet(f"{out}/raw_archive").select("stream", "id", "name", "content")


def ingest_with_raw_copies(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Ingest the landed envelopes as a stream with raw archiving on.  Every record
    adds a full copy, named after the greatest number that the stored raw archive or
    an earlier batch gave its id; returns the copies added."""
    out = output or run_dir(spark, "ingest_with_raw_copies")
    stream = read_envelopes(spark, table_path(tables_dir, "envelopes"), streaming=True)
    streaming.run_pipeline(stream, out, f"{out}/_checkpoint", sinks_on=("archive",), archive_raw=True, existing_raw=table(spark, tables_dir, "raw_archive"))
    return spark.read.schema(RAW_ARCHIVE_SCHEMA).parquet(f"{out}/raw_archive").select("stream", "id", "name", "content")


def index_bulk_export(spark: SparkSession, tables_dir: str, bulk_size: int = 5, output: str = "") -> DataFrame:
    """Write every search document once as bulk-request files of ``bulk_size``
    documents; returns the files read back as (index_name, id, doc)."""
    out = _feed(spark, tables_dir, "index_bulk_export", output, sinks=("index",), bulk_size=bulk_size)
    return sinks.read_index_bulk(spark, f"{out}/index")


def index_upsert_snapshot(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Merge the new documents into the stored index snapshot (same id: the
    newer one wins) and write the merged index; returns it."""
    out = output or run_dir(spark, "index_upsert_snapshot")
    docs = index.documents_of_parsed(parsed_envelopes(spark, tables_dir), (F.col("received_at"),))
    sinks.upsert_index(table(spark, tables_dir, "index_snapshot"), docs, f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def run_full_ingest(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """The streaming pipeline with every sink on; returns how many records each
    sink received."""
    out = output or run_dir(spark, "run_full_ingest")
    stream = read_envelopes(spark, table_path(tables_dir, "envelopes"), streaming=True)
    streaming.run_pipeline(stream, out, f"{out}/_checkpoint")
    def records(df):
        return df.agg(F.count(F.lit(1)).alias("records"))

    counts = [
        ("republish", records(sinks.read_tables(spark, out, "outbox"))),
        ("archive", records(sinks.read_rolling_archive(spark, f"{out}/archive"))),
        ("index", sinks.count_index_bulk(spark, f"{out}/index")),
        ("dead_letters", records(sinks.read_tables(spark, out, "DEAD"))),
    ]
    parts = [df.select(F.lit(name).alias("sink"), "records") for name, df in counts]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def run_paths_until(spark: SparkSession, folders: dict, output: str, stop_requested, interval: str = "10 seconds") -> DataFrame:
    """Take in envelopes from all input paths as they land until ``stop_requested()``
    is true: into an outbox per path and the shared archive, index and dead letters.

    ``folders`` maps a path number to its landing folder.  Called again with the same
    ``output``, the job goes on where it stopped.  Returns the records of each path
    that each sink received so far: ``(path, sink, records)``."""
    stream = union_paths({path: read_envelopes(spark, folder, streaming=True) for path, folder in folders.items()})
    query = streaming.run_pipeline(stream, output, f"{output}/_checkpoint", sinks_on=("republish_by_path", "archive", "index"), interval=interval)
    streaming.run_until(stop_requested, [query])
    return sinks.read_tables(spark, output, "RECEIPTS").groupBy("path", "sink").agg(F.sum("records").alias("records"))


def replay_safe_ingest(spark: SparkSession, tables_dir: str, horizon_seconds: int = 24 * 3600, output: str = "") -> DataFrame:
    """Envelopes without redeliveries: per guid, a delivery within the horizon
    after the last kept one is dropped."""
    work = output or run_dir(spark, "replay_safe_ingest")
    stream = read_envelopes(spark, table_path(tables_dir, "envelopes"), streaming=True)
    kept = replay_safe(spark, stream, work, "guid", "received_at", horizon_seconds)
    return kept.select(*ENVELOPE_COLUMNS)


def kafka_replay_safe_ingest(spark: SparkSession, tables_dir: str, horizon_seconds: int = 24 * 3600, output: str = "") -> DataFrame:
    """Topic records without repeated guids within the horizon (by broker time);
    records that do not split are all kept."""
    from tradewire.sources.kafka import split_envelopes

    work = output or run_dir(spark, "kafka_replay_safe_ingest")
    records = read_kafka_records(spark, path=table_path(tables_dir, "kafka_records"), streaming=True)
    kept = replay_safe(spark, split_envelopes(records), work, "guid", "timestamp", horizon_seconds)
    return kept.select("topic", "partition", "offset", "guid", "timestamp")


def _partials(spark: SparkSession, tables_dir: str, job: str, aggregate, output: str = "") -> DataFrame:
    out = output or run_dir(spark, job)
    stream = read_envelopes(spark, table_path(tables_dir, "envelopes"), streaming=True)
    streaming.windowed_partials(stream, f"{out}/partials", f"{out}/_checkpoint", aggregate)
    return spark.read.parquet(f"{out}/partials").drop("batch_id")


def throughput_by_window(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Messages per path in one-minute windows of arrival time, late rows included."""
    return streaming.throughput_totals(_partials(spark, tables_dir, "throughput_by_window", streaming.throughput_partials, output))


def dead_letters_by_window(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Dead letters per stage in five-minute windows of arrival time."""
    return streaming.dead_letter_totals(
        _partials(spark, tables_dir, "dead_letters_by_window", streaming.dead_letter_partials, output)
    )


def distinct_senders_by_window_approx(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Hourly FIX messages and approximate distinct senders (HLL sketches)."""
    return streaming.sender_totals(
        _partials(spark, tables_dir, "distinct_senders_by_window_approx", streaming.sender_partials, output)
    )
