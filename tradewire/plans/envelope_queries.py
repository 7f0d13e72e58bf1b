"""Reports over the landed envelopes: decoding, routing, dead letters,
conservation, volume mix, duplicates, types, dates and payload sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.operators import decode
from tradewire.operators.normalize import dead_letter_rows, rows_where
from tradewire.operators.sinks import read_tables, write_batch
from tradewire.session import run_dir
from tradewire.plans.tables import envelopes, parsed_envelopes, spread, table
from tradewire.schemas import DEAD_LETTER_COLUMNS, ENVELOPE_COLUMNS
from tradewire.sources.landing import union_paths as combine_paths
from tradewire.sources.landing import wrap_text_messages as wrap

EXPECTED_TYPES = ["FIX", "TXT", "XML", "COMP_FIX", "COMP_TXT", "COMP_XML"]

# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the queries below return, independently of the Spark code.
_FORMAT_SQL = r"""CASE WHEN type IS NULL THEN NULL
     WHEN regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%FIX' THEN 'FIX'
     WHEN regexp_replace(type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%TXT' THEN 'TXT'
     ELSE 'XML' END"""

READ_ENVELOPES_SQL = "SELECT * FROM envelopes"

ROUTE_BY_TYPE_SQL = f"""
SELECT guid, type, received_at, path, format,
       CASE WHEN format = 'FIX' THEN 'FIX' WHEN format IS NOT NULL THEN 'XML_TXT' END AS stream
FROM (SELECT guid, type, received_at, path, {_FORMAT_SQL} AS format FROM envelopes)
"""

MESSAGE_MIX_BY_PATH_SQL = f"""
SELECT path, {_FORMAT_SQL} AS format, coalesce(starts_with(type, 'COMP_'), false) AS compressed,
       count(*) AS messages, sum(coalesce(octet_length(raw_message), 0)) AS stored_bytes
FROM envelopes GROUP BY ALL
"""

UNEXPECTED_TYPES_SQL = f"""
SELECT type, count(*) AS rows, {_FORMAT_SQL} AS format,
       CASE WHEN type IS NULL THEN NULL WHEN {_FORMAT_SQL} = 'FIX' THEN 'FIX' ELSE 'XML_TXT' END AS stream,
       coalesce(starts_with(type, 'COMP_'), false) AS compressed
FROM envelopes
WHERE type IS NULL OR type NOT IN ('FIX', 'TXT', 'XML', 'COMP_FIX', 'COMP_TXT', 'COMP_XML')
GROUP BY type
"""

ENVELOPE_DATE_QUALITY_SQL = r"""
WITH d AS (
  SELECT guid, received_at, effective_date AS e, termination_date AS t,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(effective_date, '%Y-%m-%d')::DATE END AS effective,
         CASE WHEN regexp_full_match(termination_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(termination_date, '%Y-%m-%d')::DATE END AS termination
  FROM envelopes)
SELECT guid, received_at, effective, termination,
       CASE WHEN e IS NULL OR e = '' OR t IS NULL OR t = '' THEN 'missing'
            WHEN effective IS NULL OR termination IS NULL THEN 'unparseable'
            WHEN termination < effective THEN 'reversed' END AS problem
FROM d
"""

DUPLICATE_GUID_REPORT_SQL = """
SELECT guid, count(*) AS copies,
       count(*) - count(DISTINCT (guid, filename, type, raw_message, effective_date, termination_date, received_at, path))
         AS exact_copies,
       count(DISTINCT raw_message) AS payloads, count(DISTINCT path) AS paths,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM envelopes WHERE guid IS NOT NULL
GROUP BY guid HAVING count(*) >= 2
"""

UNION_PATHS_SQL = "SELECT * FROM envelopes WHERE path BETWEEN 1 AND 6"


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table as declared: every row unchanged, payload bytes undecoded."""
    return envelopes(spark, tables_dir)


def decompress_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text of every envelope, gunzipped where the type says so."""
    return decode.decompress_payloads(spread(spark, envelopes(spark, tables_dir)))


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message format and output stream of every envelope, from its type."""
    return decode.route_by_type(envelopes(spark, tables_dir))


def dead_letters(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Every envelope normalization cannot turn into a record, with stage and
    reason, written to its own dead-letter table; returns that table."""
    out = output or run_dir(spark, "dead_letters")
    dead = dead_letter_rows(parsed_envelopes(spark, tables_dir)).select(*DEAD_LETTER_COLUMNS)
    write_batch(dead, f"{out}/DEAD", 0)
    return read_tables(spark, out, "DEAD")


def conservation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: input envelopes against FIX records, XML_TXT records and dead letters."""
    kinds = parsed_envelopes(spark, tables_dir).select("outcome")
    counts = kinds.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("outcome") == "FIX", 1)).alias("fix_rows"),
        F.count(F.when(F.col("outcome") == "XML_TXT", 1)).alias("xml_txt_rows"),
        F.count(F.when(F.col("outcome") == "DEAD", 1)).alias("dead_rows"),
    )
    return counts.withColumn(
        "balanced", F.col("fix_rows") + F.col("xml_txt_rows") + F.col("dead_rows") == F.col("input_rows")
    )


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per stage: rows, distinct guids and the arrival span."""
    dead = dead_letter_rows(parsed_envelopes(spark, tables_dir))
    return dead.groupBy("stage").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("guid").alias("guids"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def message_mix_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and stored bytes per path, format and compression.  Reads only
    type, payload length and path, so no payload is decoded."""
    env = envelopes(spark, tables_dir)
    return env.groupBy(
        "path",
        decode.message_format(F.col("type")).alias("format"),
        decode.is_compressed(F.col("type")).alias("compressed"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("raw_message"), F.lit(0))).cast("long").alias("stored_bytes"),
    )


def duplicate_guid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guids delivered more than once: copies, exact copies, distinct payloads,
    paths and the arrival span.

    Rows and payloads are compared through SHA-256 digests, so the shuffle
    carries fixed-size keys instead of payload bytes, and exact repeats are
    folded into one variant with a count before the per-guid step.  The
    payload is hashed once; the row digest covers the payload digest and the
    other columns."""
    env = envelopes(spark, tables_dir).filter(F.col("guid").isNotNull())
    hashed = env.withColumn("payload_digest", F.sha2(F.col("raw_message"), 256))
    row = F.struct(*[F.col("payload_digest") if c == "raw_message" else F.col(c) for c in ENVELOPE_COLUMNS])
    keyed = hashed.select(
        "guid", "path", "received_at", F.sha2(F.to_json(row), 256).alias("row_digest"), "payload_digest"
    )
    variants = keyed.groupBy("guid", "row_digest", "payload_digest", "path", "received_at").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_guid = variants.groupBy("guid").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("payload_digest").alias("payloads"),
        F.countDistinct("path").alias("paths"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_guid.filter(F.col("copies") >= 2).select(
        "guid", "copies", (F.col("copies") - F.col("distinct_rows")).alias("exact_copies"),
        "payloads", "paths", "first_received", "last_received",
    )


def unexpected_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type values outside the six expected forms, with volume and routing."""
    env = envelopes(spark, tables_dir)
    odd = env.filter(F.col("type").isNull() | ~F.col("type").isin(EXPECTED_TYPES))
    counts = odd.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    fmt = decode.message_format(F.col("type"))
    return counts.select(
        "type", "rows", fmt.alias("format"), decode.output_stream(fmt).alias("stream"),
        decode.is_compressed(F.col("type")).alias("compressed"),
    )


def strict_date(c) -> F.Column:
    """A yyyy-MM-dd text as a real date; null for any other form."""
    t = F.col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def envelope_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each envelope's dates read strictly, with the first problem found:
    missing, unparseable or reversed."""
    env = envelopes(spark, tables_dir)
    eff, term = strict_date("effective_date"), strict_date("termination_date")
    missing = (
        F.col("effective_date").isNull() | (F.col("effective_date") == "")
        | F.col("termination_date").isNull() | (F.col("termination_date") == "")
    )
    rows = env.select("guid", "received_at", eff.alias("effective"), term.alias("termination"), missing.alias("missing"))
    problem = (
        F.when(F.col("missing"), F.lit("missing"))
        .when(F.col("effective").isNull() | F.col("termination").isNull(), F.lit("unparseable"))
        .when(F.col("termination") < F.col("effective"), F.lit("reversed"))
    )
    return rows.select("guid", "received_at", "effective", "termination", problem.alias("problem"))


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per format: decoded messages, compressed ones, stored and decoded bytes,
    largest and mean decoded size."""
    p = parsed_envelopes(spark, tables_dir)
    rows = rows_where(
        p, F.col("decoded"), F.col("format"), F.col("compressed"),
        F.octet_length("raw_message").alias("stored"), F.octet_length("text").alias("text_bytes"),
    )
    return rows.groupBy("format").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("compressed"), 1)).alias("compressed"),
        F.sum("stored").cast("long").alias("stored_bytes"),
        F.sum("text_bytes").cast("long").alias("text_bytes"),
        F.max("text_bytes").cast("long").alias("max_text_bytes"),
        F.avg("text_bytes").alias("avg_text_bytes"),
    )


def path_sources(spark: SparkSession, tables_dir: str) -> dict:
    """Six input paths, one per path value; each read prunes to its own rows."""
    env = envelopes(spark, tables_dir)
    return {n: env.filter(F.col("path") == n) for n in range(1, 7)}


def union_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six input paths combined into one envelope stream tagged by path."""
    return combine_paths(path_sources(spark, tables_dir))


def outcomes_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file name: envelopes landed, and how many became FIX records,
    XML_TXT records or dead letters, to find the batch files that break.  One
    end-of-day file can carry a large share of the feed; the aggregation is
    partial on the map side, so that file's rows never meet in one task."""
    p = parsed_envelopes(spark, tables_dir)
    return p.select("filename", "outcome").groupBy("filename").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.when(F.col("outcome") == "FIX", 1)).alias("fix_rows"),
        F.count(F.when(F.col("outcome") == "XML_TXT", 1)).alias("xml_txt_rows"),
        F.count(F.when(F.col("outcome") == "DEAD", 1)).alias("dead_rows"),
    )


def wrap_text_messages(spark: SparkSession, tables_dir: str, message_type: str = "XML") -> DataFrame:
    """Bare payloads given an envelope: SHA-256 guid of the text as stored, the
    caller's type, and the read time as arrival time."""
    return wrap(table(spark, tables_dir, "bare_messages"), message_type)
