"""Decoding and routing of envelopes: narrow, row-by-row steps with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions.gzip import gunzip_text
from tradewire.functions.text import trim_control, utf8_text


def is_compressed(type_col: Column) -> Column:
    """A payload is gzipped when its type starts with ``COMP_`` (untrimmed, case-sensitive).
    A null type is not compressed."""
    return F.coalesce(type_col.startswith("COMP_"), F.lit(False))


def decoded_text(type_col: Column, raw: Column) -> Column:
    compressed = is_compressed(type_col)
    # The UDF sees only compressed payloads; Spark would call it for every row.
    unzipped = gunzip_text(F.when(compressed & type_col.isNotNull(), raw))
    return F.when(type_col.isNull() | raw.isNull(), F.lit(None).cast("string")).when(compressed, unzipped).otherwise(utf8_text(raw))


def decode_failure(type_col: Column, raw: Column, text: Column) -> Column:
    return (
        F.when(type_col.isNull(), F.lit("type is null"))
        .when(raw.isNull(), F.lit("payload is null"))
        .when(text.isNull(), F.lit("payload is not complete, valid gzip"))
    )


def decompress_payloads(envelopes: DataFrame) -> DataFrame:
    """Payload bytes to message text.  Compressed rows are gunzipped, the others
    read as UTF-8 (invalid bytes become U+FFFD).  ``ok`` is false, and ``text``
    null, for a null type, a null payload or broken gzip."""
    text = decoded_text(F.col("type"), F.col("raw_message"))
    return (
        envelopes.withColumn("compressed", is_compressed(F.col("type")))
        .withColumn("text", text)
        .select(
            "guid", "filename", "type", "compressed", "text", "effective_date", "termination_date",
            "received_at", "path", F.col("text").isNotNull().alias("ok"),
        )
    )


def message_format(type_col: Column) -> Column:
    """'FIX', 'TXT' or 'XML' from the case-sensitive suffix of the trimmed type;
    null for a null type."""
    t = trim_control(type_col)
    return (
        F.when(type_col.isNull(), F.lit(None).cast("string"))
        .when(t.endswith("FIX"), F.lit("FIX"))
        .when(t.endswith("TXT"), F.lit("TXT"))
        .otherwise(F.lit("XML"))
    )


def output_stream(format_col: Column) -> Column:
    return F.when(format_col == "FIX", F.lit("FIX")).when(format_col.isNotNull(), F.lit("XML_TXT"))


def route_by_type(envelopes: DataFrame) -> DataFrame:
    """Add ``format`` and ``stream`` (``FIX`` or ``XML_TXT``) to each envelope."""
    fmt = message_format(F.col("type"))
    return envelopes.select("guid", "type", "received_at", "path", fmt.alias("format")).withColumn(
        "stream", output_stream(F.col("format"))
    )
