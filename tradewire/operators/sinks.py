"""Writers.  Every writer is idempotent per batch: it replaces the folder of its
own batch (``batch_id=N``), so a retried micro-batch or a rerun of a batch job
rewrites the same files instead of adding rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators import archive, index
from tradewire.operators.bulk_files import read_bulks, write_bulks
from tradewire.operators.normalize import fix_tags, fix_xml_of, parse_messages
from tradewire.operators.republish import republish_value
from tradewire.functions import stv as stvf
from tradewire.schemas import DEAD_LETTER_COLUMNS, FIX_RECORD_COLUMNS, OUTCOME_COLUMNS, XML_TXT_RECORD_COLUMNS
from tradewire.session import local_path, path_exists

ARCHIVE_MAX_RECORDS = 20000
ARCHIVE_MAX_RECORDS_FALLBACK = 2000
INDEX_BULK_SIZE = 100


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Replace this batch's folder of ``table``."""
    w = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(batch_folder(table, batch_id))


def normalized_batch(parsed: DataFrame, xml_of: tuple = ("FIX", "XML_TXT"), keep: tuple = ()) -> DataFrame:
    """One row per input row with every output it feeds: the outcome columns and
    a ``fix``, ``xml_txt`` or ``dead`` struct (the other two null).  Computing
    all of them in one projection parses each message once for every sink.

    ``xml_of`` names the streams whose XML form some sink reads; it is null in others."""
    is_txt = F.col("format") == "TXT"
    fix = F.struct(
        F.col("guid").alias("id"), *fix_tags(F.col("fix_text")),
        (fix_xml_of(F.col("fix_text")) if "FIX" in xml_of else F.lit(None).cast("string")).alias("xml_message"),
        F.col("text").alias("raw_message"),
    )
    txt_xml = stvf.stv_xml(F.col("stv_entries"), F.col("stv_arrays"), F.col("stv_members")) if "XML_TXT" in xml_of else F.lit(None)
    xml_txt = F.struct(
        F.col("guid").alias("id"), F.col("guid").alias("tradeId"), F.col("filename").alias("sourceId"),
        F.when(is_txt, F.lit("RAW")).otherwise(F.lit("XML")).alias("contentType"),
        F.when(is_txt, txt_xml).otherwise(F.lit("")).cast("string").alias("xml_message"),
        F.col("text").alias("raw_message"), F.col("effective_date"), F.col("termination_date"),
    )
    dead = F.struct(
        *[F.col(c) for c in ("guid", "received_at", "path", "stage", "reason")], F.col("raw_message").alias("raw")
    )
    return parsed.select(
        *OUTCOME_COLUMNS,
        *keep,
        F.when(F.col("outcome") == "FIX", fix).alias("fix"),
        F.when(F.col("outcome") == "XML_TXT", xml_txt).alias("xml_txt"),
        F.when(F.col("outcome") == "DEAD", dead).alias("dead"),
    )


def stored_batch(norm: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """A normalized batch written to ``NORMALIZED`` and read back.  However large the
    batch, executors hold none of it, a lost one costs no second parse, and each sink
    reads only the columns it needs."""
    write_batch(norm, f"{out_dir}/NORMALIZED", batch_id)
    return norm.sparkSession.read.schema(norm.schema).parquet(batch_folder(f"{out_dir}/NORMALIZED", batch_id))


def split_outputs(norm: DataFrame) -> dict:
    """The FIX, XML_TXT and dead-letter rows of a stored normalized batch."""
    return {
        "FIX": norm.filter(F.col("fix").isNotNull()).select("fix.*").select(*FIX_RECORD_COLUMNS),
        "XML_TXT": norm.filter(F.col("xml_txt").isNotNull()).select("xml_txt.*").select(*XML_TXT_RECORD_COLUMNS),
        "DEAD": norm.filter(F.col("dead").isNotNull()).select("dead.*").select(*DEAD_LETTER_COLUMNS),
    }


def ingest_batch(messages: DataFrame, out_dir: str, batch_id: int = 0, strict: bool = False, keep: tuple = ()) -> None:
    """Normalize one batch of decoded messages (see ``parse_messages``) and write
    the FIX, XML_TXT, dead-letter and outcome tables under ``out_dir``.  The
    outcome table has one row per input row, with the ``keep`` columns too.

    The normalized batch is stored once and the four writes read it, so no message
    is parsed twice."""
    norm = stored_batch(normalized_batch(parse_messages(messages, strict), keep=keep), out_dir, batch_id)
    for name, df in split_outputs(norm).items():
        write_batch(df, f"{out_dir}/{name}", batch_id)
    write_batch(norm.select(*OUTCOME_COLUMNS, *keep), f"{out_dir}/OUTCOMES", batch_id)


SINKS = ("republish", "archive", "index")


def feed_sinks(messages: DataFrame, out_dir: str, batch_id: int = 0, normalize: bool = True,
               sinks=SINKS, archive_raw: bool = False, inline_raw: bool = False,
               max_records: int = ARCHIVE_MAX_RECORDS, bulk_size: int = INDEX_BULK_SIZE,
               republish_target: dict = None, existing_raw: DataFrame = None) -> None:
    """Normalize one batch once and feed every enabled sink: the republish
    outbox (or topic), the rolling archive (and raw copies when
    ``archive_raw``), the index bulk files, plus the dead letters.  With
    ``normalize`` off the batch is only read.

    ``existing_raw`` is the raw archive stored before the job's first batch; new
    copies take no name that it holds.  Once all sinks are written, ``RECEIPTS``
    gets the number of records of each path that each sink received."""
    if not normalize:
        messages.select(F.lit(1)).write.format("noop").mode("overwrite").save()
        return
    republished = "republish" in sinks or "republish_by_path" in sinks
    xml_of = ("FIX", "XML_TXT") if republished else ("XML_TXT",) if archive_raw else ()
    norm = stored_batch(normalized_batch(parse_messages(messages), xml_of), out_dir, batch_id)
    out = split_outputs(norm)
    write_batch(out["DEAD"], f"{out_dir}/DEAD", batch_id)
    if "republish" in sinks:
        payloads = republish_values(out["FIX"], out["XML_TXT"])
        if republish_target:
            write_republished(payloads, republish_target, batch_id)
        else:
            write_outbox(payloads, f"{out_dir}/outbox", batch_id)
    if "republish_by_path" in sinks:
        write_path_outboxes(norm, f"{out_dir}/outboxes", batch_id)
    if "archive" in sinks:
        write_rolling_archive(out["FIX"], out["XML_TXT"], f"{out_dir}/archive", batch_id, max_records, inline_raw)
        if archive_raw:
            timed = norm.select("received_at", "fix", "xml_txt")
            fix = timed.filter(F.col("fix").isNotNull()).select("fix.*", "received_at")
            xt = timed.filter(F.col("xml_txt").isNotNull()).select("xml_txt.*", "received_at")
            add_raw_copies(archive.raw_copies(fix, xt), out_dir, batch_id, existing_raw)
    if "index" in sinks:
        docs = index.index_documents(out["FIX"], out["XML_TXT"])
        write_index_bulk(docs, f"{out_dir}/index", batch_id, bulk_size)
    write_batch(receipts(norm, sinks), f"{out_dir}/RECEIPTS", batch_id)


def receipts(norm: DataFrame, sinks) -> DataFrame:
    """(path, sink, records) of a normalized batch, with 0 where a sink got nothing
    of a path."""
    counts = norm.groupBy("path").agg(F.count(F.when(F.col("dead").isNull(), 1)).alias("records"), F.count("dead").alias("dead"))
    received = [F.struct(F.lit("republish" if name == "republish_by_path" else name).alias("sink"), F.col("records")) for name in sinks]
    return counts.select("path", F.inline(F.array(*received, F.struct(F.lit("dead_letters").alias("sink"), F.col("dead").alias("records")))))


def read_tables(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All batches of one written table."""
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")


def write_outbox(payloads: DataFrame, outbox: str, batch_id: int = 0) -> None:
    """The republish outbox: one unkeyed text message per record."""
    write_batch(payloads.select("value"), outbox, batch_id)


def write_path_outboxes(norm: DataFrame, outboxes: str, batch_id: int = 0) -> None:
    """An outbox per input path (``path=N/batch_id=M``) for the records of a
    normalized batch, so a consumer reads only its own path's messages.  A retried
    batch replaces its own folders and no others."""
    of = lambda name: F.when(F.col("fix").isNotNull(), F.col(f"fix.{name}")).otherwise(F.col(f"xml_txt.{name}"))
    records = norm.where("fix is not null or xml_txt is not null")
    messages = records.select(republish_value(of("xml_message"), of("raw_message")).alias("value"), "path", F.lit(int(batch_id)).alias("batch_id"))
    messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path", "batch_id").parquet(outboxes)


def kafka_producer_options(**target) -> dict:
    """Settings of the republish topic's producer: batches are gzip-compressed
    unless ``target`` says otherwise."""
    return {"kafka.compression.type": "gzip", **target}


def write_republished(payloads: DataFrame, target: dict, batch_id: int = 0) -> None:
    """Send one unkeyed message per record.  With ``kafka.bootstrap.servers`` in
    ``target`` the rows go to the topic through Spark's Kafka sink (at least
    once); otherwise they land as (key, value) rows in ``target['path']``, the
    same layout a topic export has."""
    rows = payloads.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
    if "kafka.bootstrap.servers" in target:
        rows.write.format("kafka").options(**kafka_producer_options(**target)).save()
    else:
        write_batch(rows, target["path"], batch_id, compression="gzip")


def write_rolling_archive(fix: DataFrame, xml_txt: DataFrame, base: str, batch_id: int = 0,
                          max_records: int = ARCHIVE_MAX_RECORDS, inline_raw: bool = False) -> None:
    """Archive lines as text under ``HIVE_FIX/`` and ``HIVE_XMLTXT/``, at most
    ``max_records`` lines per file (a new file starts after that many).  Line breaks
    inside a value are left out, so every record is one line."""
    column = "line_inline" if inline_raw else "line"
    n = max_records or ARCHIVE_MAX_RECORDS_FALLBACK
    for folder, lines in (("HIVE_FIX", archive.archive_fix_rows(fix)), ("HIVE_XMLTXT", archive.archive_xmltxt_rows(xml_txt))):
        write_batch(lines.select(F.translate(column, "\r\n", "").alias("value")), f"{base}/{folder}", batch_id, "text", maxRecordsPerFile=n)


def read_rolling_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive read back: one row per line, with the stream folder it is in."""
    parts = []
    for folder in ("HIVE_FIX", "HIVE_XMLTXT"):
        lines = spark.read.text(f"{base}/{folder}").select(F.lit(folder).alias("stream"), F.col("value").alias("line"))
        parts.append(lines)
    return parts[0].unionByName(parts[1])


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Each document as its two bulk-request lines: the action, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"), F.col("id").alias("_id")).alias("index")))
    return docs.select("index_name", F.concat(action, F.lit("\n"), F.col("doc")).alias("value"))


def write_index_bulk(docs: DataFrame, base: str, batch_id: int = 0, bulk_size: int = INDEX_BULK_SIZE) -> None:
    """Bulk-request files per index, each holding at most ``bulk_size`` documents.
    Every document is written once; the last partial bulk is written too."""
    folder = local_path(docs.sparkSession, base)
    if folder:
        write_bulks(bulk_lines(docs), folder, batch_folder(folder, batch_id), bulk_size)
    else:
        out = batch_folder(base, batch_id)
        bulk_lines(docs).write.mode("overwrite").partitionBy("index_name").option("maxRecordsPerFile", bulk_size).text(out)


def read_index_bulk(spark: SparkSession, base: str) -> DataFrame:
    """The bulk files read back: one row per (action, document) pair."""
    folder = local_path(spark, base)
    files = read_bulks(spark, folder) if folder else spark.read.text(base, wholetext=True)
    lines = F.split(F.regexp_replace(F.col("value"), "\n\\z", ""), "\n", -1)
    if "index_name" not in files.columns:  # nothing was indexed, so no folder names an index
        files = files.withColumn("index_name", F.lit(None).cast("string"))
    pairs = files.select(
        "index_name",
        F.inline(
            F.transform(
                F.sequence(F.lit(0), (F.size(lines) / 2).cast("int") - 1),
                lambda i: F.struct(F.get(lines, i * 2).alias("action"), F.get(lines, i * 2 + 1).alias("doc")),
            )
        ),
    )
    return pairs.select("index_name", F.get_json_object("action", "$.index._id").alias("id"), "doc")


def count_index_bulk(spark: SparkSession, base: str) -> DataFrame:
    """One row: the number of documents in the bulk files, counted without
    parsing them (every document is an action line plus a document line)."""
    return spark.read.text(base).agg((F.count(F.lit(1)) / 2).cast("long").alias("records"))


#: After so many batches their raw-copy numbers are merged into one table.
MERGED_BATCHES = 100


def raw_copy_numbers(spark: SparkSession, table: str, batch_id: int, existing: DataFrame = None) -> DataFrame:
    """``(stream, called, next)`` as it was before this batch, so that a retried batch
    gives the same names.

    ``table`` has the numbers that each batch reached, and merged ones as of every
    ``MERGED_BATCHES``-th batch; the first of those comes from ``existing``, the only
    time that the stored archive is read."""
    schema = "stream string, called string, next long, batch_id long"

    def known(since: int, until: int) -> DataFrame:
        rows = spark.read.schema(schema).parquet(f"{table}/merged/before={since}").drop("batch_id")
        if path_exists(spark, f"{table}/batches"):
            batches = spark.read.schema(schema).parquet(f"{table}/batches")
            rows = rows.union(batches.where((F.col("batch_id") >= since) & (F.col("batch_id") < until)).drop("batch_id"))
        return rows.groupBy("stream", "called").agg(F.max("next").alias("next"))

    since = batch_id - batch_id % MERGED_BATCHES
    merged = f"{table}/merged/before={since}"
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        if since:
            numbers = known(since - MERGED_BATCHES, since)
        elif existing is not None:
            numbers = archive.next_numbers(existing)
        else:
            numbers = spark.createDataFrame([], "stream string, called string, next long")
        numbers.write.mode("overwrite").parquet(merged)
    return known(since, batch_id)


def add_raw_copies(copies: DataFrame, out_dir: str, batch_id: int, existing: DataFrame = None) -> None:
    """Store a batch's raw copies under names that no earlier copy has, and the
    numbers they reach.  No batch reads the archive itself."""
    spark, numbers = copies.sparkSession, f"{out_dir}/raw_numbers"
    named = archive.name_raw_copies(copies, raw_copy_numbers(spark, numbers, batch_id, existing))
    added = batch_folder(f"{out_dir}/raw_archive", batch_id)
    named.select("stream", "id", "name", "content", F.current_timestamp().alias("written_at")).write.mode("overwrite").partitionBy("stream").parquet(added)
    stored = spark.read.schema("id string, name string, stream string").parquet(added)
    write_batch(archive.next_numbers(stored), f"{numbers}/batches", batch_id)


def append_raw_copies(copies: DataFrame, existing: DataFrame, table: str, batch_id: int = 0) -> DataFrame:
    """Number new raw copies after the stored ones and append them to the raw
    archive table (partitioned by stream).  ``existing`` must hold the archive
    as it was before this batch, so a retried batch gets the same names."""
    named = archive.number_raw_copies(copies, existing.select("stream", "id"))
    out = named.select("stream", "id", "name", "content", F.current_timestamp().alias("written_at"))
    out.write.mode("overwrite").partitionBy("stream").parquet(batch_folder(table, batch_id))
    return named


def upsert_index(snapshot: DataFrame, new_docs: DataFrame, table: str) -> None:
    """Write the merged index (new documents replace older ones with the same id)."""
    index.upsert_documents(snapshot, new_docs).write.mode("overwrite").parquet(table)


def republish_values(fix: DataFrame, xml_txt: DataFrame) -> DataFrame:
    both = fix.select("id", "xml_message", "raw_message").unionByName(xml_txt.select("id", "xml_message", "raw_message"))
    return both.select("id", republish_value(F.col("xml_message"), F.col("raw_message")).alias("value"))
