"""Jobs over what earlier runs stored: the old text archive moved into typed
tables, and the sinks compared with the landed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions import fix as fixf
from tradewire.operators import sinks
from tradewire.operators.index import index_documents
from tradewire.operators.normalize import fix_tags, rows_where
from tradewire.plans.tables import parsed_envelopes, table
from tradewire.schemas import FIX_TAG_COLUMNS
from tradewire.session import run_dir
from tradewire.sources.archive import read_archive

# Reference SQL (DuckDB dialect): what becomes of each line of the text archive.
MIGRATE_TEXT_ARCHIVE_SQL = """
WITH l AS (SELECT *, string_split(line, ',') AS p FROM archive_lines
           WHERE line <> '' AND stream IN ('HIVE_FIX', 'HIVE_XMLTXT')),
t AS (SELECT *, CASE WHEN stream = 'HIVE_FIX' THEN len(p) = 8 OR (len(p) = 9 AND starts_with(p[9], '8='))
                     ELSE len(p) IN (4, 5) AND p[3] IN ('RAW', 'XML') AND p[4] = p[1] END AS trusted FROM l),
r AS (SELECT *, row_number() OVER (PARTITION BY stream, line ORDER BY file_name, line_no) AS n FROM t)
SELECT stream, file_name, line_no, CASE WHEN trusted THEN nullif(p[1], 'null') END AS id,
       CASE WHEN NOT trusted THEN 'quarantined' WHEN n = 1 THEN 'migrated' ELSE 'repeated' END AS outcome
FROM r
"""


def line_outcomes(lines: DataFrame) -> DataFrame:
    """The archive lines with ``outcome``: 'quarantined' where a comma inside a
    value may have moved the columns, 'migrated' for the first of equal lines of
    a stream, 'repeated' for the others.

    Equal lines are reduced to their first place before any row is joined, and
    the join is on places, so a line with very many copies is no hot key."""
    parts = F.split("line", ",", -1)
    n = F.size(parts)
    fix = (n == 8) | ((n == 9) & F.get(parts, 8).startswith("8="))
    xml_txt = n.isin(4, 5) & F.get(parts, 2).isin("RAW", "XML") & (F.get(parts, 3) == F.get(parts, 0))
    known = lines.where("line != '' and stream in ('HIVE_FIX', 'HIVE_XMLTXT')")
    judged = known.withColumn("trusted", F.when(F.col("stream") == "HIVE_FIX", fix).otherwise(xml_txt))
    first = judged.where("trusted").groupBy("stream", "line").agg(F.min(F.struct("file_name", "line_no")).alias("at"))
    first = first.select(F.col("stream").alias("_stream"), F.col("at.file_name").alias("_file"), F.col("at.line_no").alias("_line"))
    same = (F.col("stream") == F.col("_stream")) & F.col("file_name").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
    outcome = F.when(~F.col("trusted"), "quarantined").when(F.col("_stream").isNotNull(), "migrated").otherwise("repeated")
    return judged.join(first, same, "left").select(*lines.columns, outcome.alias("outcome"))


def migrate_text_archive(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Move the comma-delimited archive into typed tables: FIX lines by trade date,
    XML_TXT lines, and lines whose columns can't be trusted, unchanged.  Returns
    what became of each line."""
    out = output or run_dir(spark, "migrate_text_archive")
    line_outcomes(table(spark, tables_dir, "archive_lines")).write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/lines")
    schema = "stream string, file_name string, line_no int, line string, outcome string"
    lines = spark.read.schema(schema).parquet(f"{out}/lines")
    migrated = lines.where("outcome = 'migrated'")
    # The folders are named by a copy, since reading them back guesses a type and loses empty dates.
    fix = read_archive(migrated, "HIVE_FIX").withColumn("trade_date", F.col("tag75"))
    fix.repartition("trade_date", F.pmod("line_no", F.lit(16))).write.mode("overwrite").partitionBy("trade_date").parquet(f"{out}/fix")
    read_archive(migrated, "HIVE_XMLTXT").write.mode("overwrite").parquet(f"{out}/xml_txt")
    lines.where("outcome = 'quarantined'").drop("outcome").write.mode("overwrite").parquet(f"{out}/quarantine")
    first = F.substring_index("line", ",", 1)
    return lines.select("stream", "file_name", "line_no", F.when((F.col("outcome") != "quarantined") & (first != "null"), first).alias("id"), "outcome")


def stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stream, id, source): one row for each entry of the text archive, the raw archive
    and the search index."""
    lines, raw, index = (table(spark, tables_dir, name) for name in ("archive_lines", "raw_archive", "index_snapshot"))
    found = None
    for stream, folder, index_name in (("FIX", "HIVE_FIX", "fix"), ("XML_TXT", "HIVE_XMLTXT", "xml_txt")):
        for source, ids in (
            ("archive_lines", read_archive(lines, folder).select("id")),
            ("raw_copies", raw.where(F.col("stream") == stream).select("id")),
            ("documents", index.where(F.col("index_name") == index_name).select(F.col("doc_id").alias("id"))),
        ):
            rows = ids.select(F.lit(stream).alias("stream"), "id", F.lit(source).alias("source"))
            found = found.union(rows) if found else rows
    return found


def reconcile_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record id, how often it landed and how often the text archive, the raw
    archive and the search index hold it, to find lost and doubled records.

    All sources go through one aggregation, so only partial counts are shuffled."""
    parsed = parsed_envelopes(spark, tables_dir)
    landed = rows_where(parsed, F.col("outcome") != "DEAD", F.col("outcome").alias("stream"), F.col("guid").alias("id")).withColumn("source", F.lit("landed"))
    found = landed.union(stored_ids(spark, tables_dir))
    sources = ("landed", "archive_lines", "raw_copies", "documents")
    return found.where("id is not null").groupBy("stream", "id").agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources])


def rebuild_search_index(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Rebuild the search index from the raw archive: one document per message id,
    from its latest usable copy, written as index bulk files.  FIX copies that can't
    be parsed go to ``quarantine``.  Returns what each document was made of.

    Copies are parsed in place; only their few indexed values are shuffled."""
    out = output or run_dir(spark, "rebuild_search_index")
    raw = table(spark, tables_dir, "raw_archive").where("stream in ('FIX', 'XML_TXT')")
    is_fix = F.col("stream") == "FIX"
    checked = raw.withColumn("usable", ~is_fix | fixf.fix_well_formed(fixf.fix_pieces("content")))
    checked.where("not usable").drop("usable").write.mode("overwrite").parquet(f"{out}/quarantine")
    tags = [F.when(is_fix, tag).alias(name) for tag, name in zip(fix_tags(F.col("content")), FIX_TAG_COLUMNS)]
    kind = F.when(~is_fix, F.when(F.col("content").startswith("<message>"), "RAW").otherwise("XML")).alias("contentType")
    copies = rows_where(checked, F.col("usable"), F.lower("stream").alias("index_name"), "id", "written_at", "name", *tags, kind)
    values = [*FIX_TAG_COLUMNS, "contentType"]
    latest = copies.groupBy("index_name", "id").agg(F.max(F.struct("written_at", "name", *values)).alias("copy"))
    latest.select("index_name", "id", *(f"copy.{v}" for v in values)).write.mode("overwrite").parquet(f"{out}/documents")
    found = spark.read.parquet(f"{out}/documents")
    missing = {name: F.lit(None).cast("string") for name in ("sourceId", "effective_date", "termination_date")}
    xml_txt = found.where("index_name = 'xml_txt'").withColumns({"tradeId": F.col("id"), **missing})
    sinks.write_index_bulk(index_documents(found.where("index_name = 'fix'"), xml_txt), f"{out}/index")
    return found.select("index_name", F.col("id").alias("doc_id"), *FIX_TAG_COLUMNS, F.col("contentType").alias("content_type"))
