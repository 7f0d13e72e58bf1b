"""Sink projections and reports over what earlier runs left in the sinks:
republish values, archive lines, index documents, the archive read back for
SQL, and searches over the current index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.operators import archive, index
from tradewire.operators.normalize import fix_records, parse_envelopes, xml_txt_records
from tradewire.operators.republish import republish_payloads as payloads
from tradewire.plans.tables import envelopes, parsed_envelopes, table
from tradewire.sources.archive import field_counts, read_archive

# What the archive totals by trade date and sender are, as SQL over the
# registered view of the read-back FIX archive.
ARCHIVE_COUNTS_BY_TRADE_DATE_SQL = """
SELECT tag75, tag49, count(*) AS rows, count(DISTINCT id) AS ids
FROM archive_fix
GROUP BY tag75, tag49
"""


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the queries below return, independently of the Spark code.
READ_ARCHIVE_FIX_SQL = """
SELECT file_name, line_no,
       nullif(p[1], 'null') AS id, nullif(p[2], 'null') AS tag35, nullif(p[3], 'null') AS tag49,
       nullif(p[4], 'null') AS tag52, nullif(p[5], 'null') AS tag60, nullif(p[6], 'null') AS tag75,
       nullif(p[7], 'null') AS tag600, nullif(p[8], 'null') AS tag609, nullif(p[9], 'null') AS raw
FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM archive_lines
      WHERE stream = 'HIVE_FIX' AND line <> '')
"""

READ_ARCHIVE_XMLTXT_SQL = """
SELECT file_name, line_no,
       nullif(p[1], 'null') AS id, nullif(p[2], 'null') AS sourceId, nullif(p[3], 'null') AS contentType,
       nullif(p[4], 'null') AS tradeId, nullif(p[5], 'null') AS raw
FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM archive_lines
      WHERE stream = 'HIVE_XMLTXT' AND line <> '')
"""

ARCHIVE_SHIFTED_LINES_SQL = """
SELECT stream, file_name, line_no, len(string_split(line, ',')) AS fields, line
FROM archive_lines
WHERE line <> '' AND (
  (stream = 'HIVE_FIX' AND len(string_split(line, ',')) NOT IN (8, 9))
  OR (stream = 'HIVE_XMLTXT' AND len(string_split(line, ',')) NOT IN (4, 5)))
"""

ARCHIVE_COUNTS_FROM_LINES_SQL = """
SELECT tag75, tag49, count(*) AS rows, count(DISTINCT id) AS ids
FROM (SELECT nullif(p[1], 'null') AS id, nullif(p[3], 'null') AS tag49, nullif(p[6], 'null') AS tag75
      FROM (SELECT string_split(line, ',') AS p FROM archive_lines WHERE stream = 'HIVE_FIX' AND line <> ''))
GROUP BY tag75, tag49
"""

INDEX_DUPLICATE_DOCS_SQL = """
SELECT index_name, doc_id, count(*) AS copies, count(DISTINCT doc) AS docs,
       min(indexed_at) AS first_indexed, max(indexed_at) AS last_indexed
FROM index_snapshot GROUP BY index_name, doc_id HAVING count(*) >= 2
"""

_CURRENT_DOCS_SQL = """
SELECT index_name, doc_id, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY indexed_at DESC, doc DESC) AS rn
  FROM index_snapshot) WHERE rn = 1
"""

SEARCH_INDEX_HITS_SQL = f"""
WITH cur AS ({_CURRENT_DOCS_SQL}),
obj AS (SELECT doc_id, doc FROM cur WHERE index_name = 'fix' AND json_valid(doc) AND json_type(doc) = 'OBJECT'),
f AS (SELECT doc_id, json_extract_string(doc, '$.tag49') AS tag49, json_extract_string(doc, '$.tag35') AS tag35,
             json_extract_string(doc, '$.tag52') AS tag52, json_extract_string(doc, '$.tag600') AS tag600 FROM obj)
SELECT row_number() OVER (ORDER BY tag52 DESC NULLS LAST, doc_id ASC) AS rank, doc_id, tag35, tag52, tag600
FROM f WHERE tag49 = 'FXDESK01'
ORDER BY tag52 DESC NULLS LAST, doc_id ASC LIMIT 100
"""

SEARCH_INDEX_FACETS_SQL = f"""
WITH cur AS ({_CURRENT_DOCS_SQL})
SELECT index_name,
       CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN
            CASE index_name WHEN 'fix' THEN json_extract_string(doc, '$.tag35')
                            WHEN 'xml_txt' THEN json_extract_string(doc, '$.contentType') END END AS facet_value,
       count(*) AS docs
FROM cur GROUP BY ALL
"""

RAW_ARCHIVE_AUDIT_SQL = r"""
WITH c AS (
  SELECT stream, id, name, strlen(content) AS bytes, written_at,
         CASE WHEN name = id THEN 0
              WHEN starts_with(name, id || '(') AND regexp_full_match(substr(name, length(id) + 1), '\(\d{1,18}\)')
              THEN CAST(substr(name, length(id) + 2, length(name) - length(id) - 2) AS BIGINT) + 1 END AS copy_no
  FROM raw_archive),
g AS (
  SELECT stream, id, count(*) AS copies,
         count(copy_no) = count(*) AND count(DISTINCT copy_no) = count(*)
           AND min(copy_no) = 0 AND max(copy_no) = count(*) - 1 AS numbering_ok
  FROM c GROUP BY stream, id)
SELECT c.stream, c.id, c.name, c.bytes, c.written_at, c.copy_no, g.copies, g.numbering_ok
FROM c JOIN g ON c.stream IS NOT DISTINCT FROM g.stream AND c.id IS NOT DISTINCT FROM g.id
"""


def republish_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text to republish for each record: its XML form, or the raw text."""
    return payloads(parsed_envelopes(spark, tables_dir))


def archive_fix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each FIX record as an archive line, without and with the cleaned raw text."""
    fix = fix_records(parsed_envelopes(spark, tables_dir), with_xml=False)
    return archive.archive_fix_rows(fix)


def archive_xmltxt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each XML_TXT record as an archive line, without and with the cleaned raw text."""
    xt = xml_txt_records(parsed_envelopes(spark, tables_dir), with_xml=False)
    return archive.archive_xmltxt_rows(xt)


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON search document per record for the fix or xml_txt index."""
    return index.documents_of_parsed(parsed_envelopes(spark, tables_dir))


def read_archive_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FIX archive lines as a typed table, registered as view ``archive_fix``."""
    return read_archive(table(spark, tables_dir, "archive_lines"), "HIVE_FIX", "archive_fix")


def read_archive_xmltxt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XML/TXT archive lines as a typed table, registered as view ``archive_xmltxt``."""
    return read_archive(table(spark, tables_dir, "archive_lines"), "HIVE_XMLTXT", "archive_xmltxt")


def archive_shifted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines whose field count is wrong for their stream (a comma inside
    a value shifted them), so they cannot be read back reliably."""
    lines = field_counts(table(spark, tables_dir, "archive_lines"))
    bad = ((F.col("stream") == "HIVE_FIX") & ~F.col("fields").isin(8, 9)) | (
        (F.col("stream") == "HIVE_XMLTXT") & ~F.col("fields").isin(4, 5)
    )
    return lines.filter(bad).select("stream", "file_name", "line_no", "fields", "line")


def archive_counts_by_trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived FIX rows and distinct ids by trade date and sender, by SQL over
    the read-back archive."""
    read_archive_fix(spark, tables_dir)
    return spark.sql(ARCHIVE_COUNTS_BY_TRADE_DATE_SQL)


def index_duplicate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents the old loader stored more than once."""
    snap = table(spark, tables_dir, "index_snapshot")
    return snap.groupBy("index_name", "doc_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("doc").alias("docs"),
        F.min("indexed_at").alias("first_indexed"),
        F.max("indexed_at").alias("last_indexed"),
    ).filter(F.col("copies") >= 2)


def search_hits(snapshot: DataFrame, sender: str, k: int = 100) -> DataFrame:
    """The ``k`` most recent current fix documents of one sender, by SendingTime text."""
    current = index.current_documents(snapshot.filter(F.col("index_name") == "fix"))
    fields = current.select(
        "doc_id",
        F.get_json_object("doc", "$.tag49").alias("tag49"),
        F.get_json_object("doc", "$.tag35").alias("tag35"),
        F.get_json_object("doc", "$.tag52").alias("tag52"),
        F.get_json_object("doc", "$.tag600").alias("tag600"),
    )
    order = [F.col("tag52").desc_nulls_last(), F.col("doc_id").asc()]
    top = fields.filter(F.col("tag49") == sender).orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "doc_id", "tag35", "tag52", "tag600")


def search_index_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The desk's latest 100 hits: current fix documents of sender FXDESK01."""
    return search_hits(table(spark, tables_dir, "index_snapshot"), "FXDESK01")


def search_index_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents counted by message type (fix) and content type (xml_txt)."""
    current = index.current_documents(table(spark, tables_dir, "index_snapshot"))
    facet = (
        F.when(F.col("index_name") == "fix", F.get_json_object("doc", "$.tag35"))
        .when(F.col("index_name") == "xml_txt", F.get_json_object("doc", "$.contentType"))
    )
    return current.groupBy("index_name", facet.alias("facet_value")).agg(F.count(F.lit(1)).alias("docs"))


def lookup_trade(spark: SparkSession, envelopes_df: DataFrame, lookup_id: str) -> DataFrame:
    """Every FIX or XML_TXT record whose id is ``lookup_id``.  The id test runs on
    the raw guid column, so it is pushed into the Parquet scan and only the
    matching envelopes are decoded and parsed."""
    p = parse_envelopes(envelopes_df.filter(F.col("guid") == lookup_id))
    extra = (F.col("received_at"),)
    fix = fix_records(p, extra, with_xml=False).select(
        F.lit("FIX").alias("stream"), "id", F.lit("FIX").alias("content_type"), "received_at", "raw_message"
    )
    xt = xml_txt_records(p, extra, with_xml=False).select(
        F.lit("XML_TXT").alias("stream"), "id", F.col("contentType").alias("content_type"), "received_at", "raw_message"
    )
    return fix.unionByName(xt)


def trade_lookup(spark: SparkSession, tables_dir: str, lookup_id: str = "") -> DataFrame:
    """Support-desk lookup of one message id across both streams.  Without an id, the
    most delivered one of the landing table is looked up (ties to the smallest)."""
    env = envelopes(spark, tables_dir)
    if not lookup_id:
        counts = env.where("guid is not null").groupBy("guid").agg(F.count(F.lit(1)).alias("n"))
        busiest = counts.orderBy(F.col("n").desc(), "guid").first()
        lookup_id = busiest["guid"] if busiest else ""
    return lookup_trade(spark, env, lookup_id)


def raw_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the stored raw copies: one row per copy with its size in bytes,
    its copy number read from the name (0 for the bare id, n + 1 for
    ``id(n)``, null for a name that follows neither form), how many copies its
    (stream, id) holds and whether those copies are numbered 0, 1, ... without
    gaps or repeats.  The per-id totals are an aggregate joined back, so a hot
    id is combined map-side and split by skew handling, never gathered into
    one task by a window."""
    raw = table(spark, tables_dir, "raw_archive")
    return archive.audit_raw_copies(raw)
