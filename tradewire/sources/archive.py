"""Reading back the delimited archive written by earlier runs, for SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIX_ARCHIVE_FIELDS = ["id", "tag35", "tag49", "tag52", "tag60", "tag75", "tag600", "tag609", "raw"]
XMLTXT_ARCHIVE_FIELDS = ["id", "sourceId", "contentType", "tradeId", "raw"]
STREAM_FIELDS = {"HIVE_FIX": FIX_ARCHIVE_FIELDS, "HIVE_XMLTXT": XMLTXT_ARCHIVE_FIELDS}


def _field(parts: Column, i: int) -> Column:
    v = F.try_element_at(parts, F.lit(i))
    return F.when(v != "null", v)


def read_archive(lines: DataFrame, stream: str, view_name: str = None) -> DataFrame:
    """The archive lines of one stream (``HIVE_FIX`` or ``HIVE_XMLTXT``) as a typed
    table.  Lines split on every comma, with no quoting; a missing field is
    null, the text 'null' is null, extra fields are ignored.  Empty lines are
    skipped.  With ``view_name`` the table is also registered for SQL."""
    names = STREAM_FIELDS[stream]
    rows = lines.filter((F.col("stream") == stream) & (F.col("line") != "")).withColumn(
        "_parts", F.split(F.col("line"), ",", -1)
    )
    table = rows.select("file_name", "line_no", *[_field(F.col("_parts"), i + 1).alias(n) for i, n in enumerate(names)])
    if view_name:
        table.createOrReplaceTempView(view_name)
    return table


def field_counts(lines: DataFrame) -> DataFrame:
    """Each non-empty line with its number of comma-separated fields."""
    return lines.filter(F.col("line") != "").withColumn("fields", F.size(F.split(F.col("line"), ",", -1)))
