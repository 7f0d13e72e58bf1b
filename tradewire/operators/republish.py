"""What the republish sinks send: one unkeyed text message per normalized record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions import stv as stvf
from tradewire.functions.text import trim_control
from tradewire.operators.normalize import fix_xml_of, rows_where


def republish_value(xml_message: Column, raw_message: Column) -> Column:
    """The XML form, or the raw text when the XML is null or blank."""
    blank = xml_message.isNull() | (trim_control(xml_message) == "")
    return F.when(blank, raw_message).otherwise(xml_message)


def record_xml() -> Column:
    """The xml_message of a normalized record, whatever its stream."""
    return (
        F.when(F.col("format") == "FIX", fix_xml_of(F.col("fix_text")))
        .when(F.col("format") == "TXT", stvf.stv_xml(F.col("stv_entries"), F.col("stv_arrays"), F.col("stv_members")))
        .otherwise(F.lit(""))
    )


def republish_payloads(parsed: DataFrame, extra: tuple = ()) -> DataFrame:
    """(id, value) for every FIX and XML_TXT record, in one pass over the parse."""
    normalized = F.col("outcome").isin("FIX", "XML_TXT")
    rows = rows_where(
        parsed, normalized, F.col("guid").alias("id"), record_xml().alias("xml_message"),
        F.col("text").alias("raw_message"), *extra,
    )
    extra_names = [c for c in rows.columns if c not in ("id", "xml_message", "raw_message")]
    return rows.select("id", republish_value(F.col("xml_message"), F.col("raw_message")).alias("value"), *extra_names)


def payloads_of_records(fix: DataFrame, xml_txt: DataFrame) -> DataFrame:
    """(id, value) from already-normalized FIX and XML_TXT tables."""
    both = fix.select("id", "xml_message", "raw_message").unionByName(xml_txt.select("id", "xml_message", "raw_message"))
    return both.select("id", republish_value(F.col("xml_message"), F.col("raw_message")).alias("value"))
