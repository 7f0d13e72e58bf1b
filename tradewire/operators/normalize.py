"""Normalization: envelopes in, FIX records, XML_TXT records and dead letters out.

``parse_envelopes`` decodes, routes and parses every envelope once, inside its
own row, and adds an ``outcome`` column.  Every other function here is a
projection and a filter over that one parse, so Catalyst prunes what a caller
does not read (for example the XML rendering when only tags are needed), and
the whole normalization is a chain of narrow stages with no Exchange.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions import fix as fixf
from tradewire.functions import stv as stvf
from tradewire.operators.decode import decode_failure, decoded_text, is_compressed, message_format, output_stream
from tradewire.schemas import DEAD_LETTER_COLUMNS, FIX_RECORD_COLUMNS, INDEXED_FIX_TAGS, OUTCOME_COLUMNS, XML_TXT_RECORD_COLUMNS


def parse_envelopes(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    """Decode, route and parse each envelope.

    Adds: compressed, text, decoded, format, stream, fix_text, fix_pieces,
    fix_ok, stv_text, stv_entries, stv_arrays, stv_members, stv_reason,
    outcome ('FIX', 'XML_TXT' or 'DEAD'), content_type, stage and reason.
    With ``strict`` a FIX message whose checksum or body length is wrong is a
    dead letter too.
    """
    return parse_messages(decode_envelopes(envelopes), strict)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add the message ``text`` (gunzipped where compressed) and, for rows that
    cannot be decoded, the stage and reason of the failure."""
    df = envelopes.withColumn("compressed", is_compressed(F.col("type"))).withColumn(
        "text", decoded_text(F.col("type"), F.col("raw_message"))
    )
    return df.withColumn("decode_stage", F.lit("decode")).withColumn(
        "decode_reason", decode_failure(F.col("type"), F.col("raw_message"), F.col("text"))
    )


def parse_messages(df: DataFrame, strict: bool = False) -> DataFrame:
    """Route and parse rows that already carry their message ``text``.

    The input has the envelope columns plus ``text`` (null when the row could
    not be decoded), ``decode_stage`` and ``decode_reason`` (where and why
    decoding failed).  Kafka records enter here with their split payload.
    """
    df = (
        df.withColumn("decoded", F.col("text").isNotNull())
        .withColumn("format", message_format(F.col("type")))
        .withColumn("stream", output_stream(F.col("format")))
        .withColumn("fix_text", F.when(F.col("decoded") & (F.col("format") == "FIX"), F.col("text")))
        .withColumn("stv_text", F.when(F.col("decoded") & (F.col("format") == "TXT"), F.col("text")))
    )
    df = df.withColumn("fix_pieces", fixf.fix_pieces("fix_text")).withColumn("stv_lines", stvf.stv_lines("stv_text"))
    df = df.withColumn("fix_ok", fixf.fix_well_formed("fix_pieces")).withColumn(
        "stv_lines_ok", F.coalesce(stvf.stv_lines_ok("stv_lines"), F.lit(False))
    )
    df = df.withColumn("stv_entries", F.when(F.col("stv_lines_ok"), stvf.stv_entry_array("stv_lines")))
    df = df.withColumn("stv_array_lines", stvf.stv_array_lines("stv_entries")).withColumn(
        "stv_sorted_members", stvf.stv_sorted_members("stv_entries")
    )
    df = df.withColumn("stv_reason", stvf.stv_reject_reason("stv_lines_ok", "stv_entries", "stv_sorted_members"))
    # Arrays numbered within their name and the last value of each member: these
    # read their input array inside the lambda, so they are used only in final
    # projections, never in the outcome filter.
    df = df.withColumn("stv_arrays", stvf.number_within_name("stv_array_lines")).withColumn(
        "stv_members", stvf.last_member_values("stv_sorted_members")
    )
    fix_reason = F.when(
        ~F.col("fix_ok"),
        F.when(fixf.fix_header_ok("fix_pieces"), F.lit("a field is not digits=value"))
        .otherwise(F.lit("the first fields are not tags 8, 9 and 35")),
    )
    if strict:
        checks = fixf.fix_trailer_checks(F.col("fix_text"))
        df = df.withColumn("fix_checks", checks)
        fix_reason = fix_reason.when(
            ~(F.col("fix_checks.checksum_ok") & F.col("fix_checks.length_ok")),
            F.lit("wrong checksum or body length"),
        )
    stage = (
        F.when(~F.col("decoded"), F.col("decode_stage"))
        .when((F.col("format") == "FIX") & fix_reason.isNotNull(), F.lit("fix"))
        .when((F.col("format") == "TXT") & F.col("stv_reason").isNotNull(), F.lit("stv"))
    )
    reason = (
        F.when(~F.col("decoded"), F.col("decode_reason"))
        .when(F.col("format") == "FIX", fix_reason)
        .when(F.col("format") == "TXT", F.col("stv_reason"))
    )
    df = df.withColumn("stage", stage).withColumn("reason", reason)
    return df.withColumn(
        "outcome", F.when(F.col("stage").isNotNull(), F.lit("DEAD")).otherwise(F.col("stream"))
    ).withColumn(
        "content_type",
        F.when(F.col("stage").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("format") == "FIX", F.lit("FIX"))
        .when(F.col("format") == "TXT", F.lit("RAW"))
        .otherwise(F.lit("XML")),
    )


def rows_where(parsed: DataFrame, condition: Column, *columns: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds and project ``columns`` from them.

    The test runs inside a generator over the parsed row instead of a Filter.
    A Filter would be pushed below the projections that parse each message,
    and Catalyst would copy the whole parse into the filter condition (many
    times over, uncompiled).  A generator cannot be bypassed that way, so
    every message is decoded and parsed exactly once.
    """
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def fix_tags(text: Column, occurrence: str = "first") -> list:
    return [fixf.fix_tag_value(text, t, occurrence).alias(f"tag{t}") for t in INDEXED_FIX_TAGS]


def fix_xml_of(fix_text: Column) -> Column:
    return fixf.fix_xml_from_text(fix_text)


def accepted_fix(parsed: DataFrame) -> Column:
    """Whether a parsed row is a FIX record.  It says the same as ``outcome``
    without reading any column of the text parse, so that parse is pruned."""
    ok = F.col("decoded") & (F.col("format") == "FIX") & F.coalesce("fix_ok", F.lit(True))
    if "fix_checks" in parsed.columns:
        ok &= F.coalesce(F.col("fix_checks.checksum_ok") & F.col("fix_checks.length_ok"), F.lit(True))
    return ok


def fix_records(parsed: DataFrame, extra: tuple = (), with_xml: bool = True) -> DataFrame:
    """The ten-column FIX stream (plus ``extra`` columns) of a parsed DataFrame.
    ``with_xml=False`` skips rendering the XML for callers that do not read it."""
    xml = fix_xml_of(F.col("fix_text")) if with_xml else F.lit(None).cast("string")
    return rows_where(
        parsed,
        accepted_fix(parsed),
        F.col("guid").alias("id"),
        *fix_tags(F.col("fix_text")),
        xml.alias("xml_message"),
        F.col("text").alias("raw_message"),
        *extra,
    )


def txt_records(parsed: DataFrame, extra: tuple = ()) -> DataFrame:
    """XML_TXT records of converted text messages: contentType 'RAW'."""
    return rows_where(
        parsed,
        F.col("decoded") & (F.col("format") == "TXT") & F.col("stv_reason").isNull(),
        F.col("guid").alias("id"),
        F.col("guid").alias("tradeId"),
        F.col("filename").alias("sourceId"),
        F.lit("RAW").alias("contentType"),
        stvf.stv_xml(F.col("stv_entries"), F.col("stv_arrays"), F.col("stv_members")).alias("xml_message"),
        F.col("text").alias("raw_message"),
        F.col("effective_date"),
        F.col("termination_date"),
        *extra,
    )


def xml_records(parsed: DataFrame, extra: tuple = ()) -> DataFrame:
    """XML_TXT records of XML messages: the payload passes through unparsed."""
    return rows_where(
        parsed,
        F.col("decoded") & (F.col("format") == "XML"),
        F.col("guid").alias("id"),
        F.col("guid").alias("tradeId"),
        F.col("filename").alias("sourceId"),
        F.lit("XML").alias("contentType"),
        F.lit("").alias("xml_message"),
        F.col("text").alias("raw_message"),
        F.col("effective_date"),
        F.col("termination_date"),
        *extra,
    )


def xml_txt_records(parsed: DataFrame, extra: tuple = (), with_xml: bool = True) -> DataFrame:
    """The XML_TXT stream in one pass: TXT rows carry their XML form, XML rows ''.
    ``with_xml=False`` skips rendering the XML for callers that do not read it."""
    is_txt = F.col("format") == "TXT"
    txt_xml = stvf.stv_xml(F.col("stv_entries"), F.col("stv_arrays"), F.col("stv_members")) if with_xml else F.lit(None)
    return rows_where(
        parsed,
        F.col("outcome") == "XML_TXT",
        F.col("guid").alias("id"),
        F.col("guid").alias("tradeId"),
        F.col("filename").alias("sourceId"),
        F.when(is_txt, F.lit("RAW")).otherwise(F.lit("XML")).alias("contentType"),
        F.when(is_txt, txt_xml).otherwise(F.lit("")).cast("string").alias("xml_message"),
        F.col("text").alias("raw_message"),
        F.col("effective_date"),
        F.col("termination_date"),
        *extra,
    )


def dead_letter_rows(parsed: DataFrame) -> DataFrame:
    """One row per rejected envelope: where it failed and why, with the original bytes."""
    return rows_where(
        parsed,
        F.col("outcome") == "DEAD",
        *[F.col(c) for c in ("guid", "received_at", "path", "stage", "reason")],
        F.col("raw_message").alias("raw"),
    )


def outcome_rows(parsed: DataFrame) -> DataFrame:
    """One row per envelope: which stream it landed in, or DEAD."""
    return parsed.select(*OUTCOME_COLUMNS)


def normalize_fix(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    return fix_records(parse_envelopes(envelopes, strict=strict)).select(*FIX_RECORD_COLUMNS)


def normalize_txt(envelopes: DataFrame) -> DataFrame:
    return txt_records(parse_envelopes(envelopes)).select(*XML_TXT_RECORD_COLUMNS)


def normalize_xml(envelopes: DataFrame) -> DataFrame:
    return xml_records(parse_envelopes(envelopes)).select(*XML_TXT_RECORD_COLUMNS)


def dead_letters(envelopes: DataFrame, strict: bool = False) -> DataFrame:
    return dead_letter_rows(parse_envelopes(envelopes, strict=strict)).select(*DEAD_LETTER_COLUMNS)
