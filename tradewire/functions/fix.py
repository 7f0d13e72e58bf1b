"""Column expressions that read FIX messages without a data dictionary.

A FIX message is a run of ``tag=value`` fields separated by byte 0x01 (SOH).
Everything here is a JVM-side expression over one row: messages are parsed in
place, never exploded and regrouped, so parsing adds no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewire.functions.text import col_of, number_repeats, xml_escape_text

SOH = "\x01"

# Standard header tags of FIX 4.4 (the StandardHeader component).
HEADER_TAGS = [
    "8", "9", "35", "34", "43", "49", "50", "52", "56", "57", "90", "91", "97", "115", "116",
    "122", "128", "129", "142", "143", "144", "145", "212", "213", "347", "369", "627", "628",
    "629", "630",
]
# Standard trailer tags of FIX 4.4 (CheckSum, Signature, SignatureLength).
TRAILER_TAGS = ["10", "89", "93"]



def fix_body(text) -> Column:
    """The message without one optional final SOH."""
    t = col_of(text)
    return F.when(t.endswith(SOH), t.substr(F.lit(1), F.char_length(t) - 1)).otherwise(t)


def fix_pieces(text) -> Column:
    """The fields as written: the text split on SOH, one final SOH ignored."""
    return F.split(fix_body(text), SOH, -1)


def fix_header_ok(pieces) -> Column:
    """True when the first three fields are tags 8, 9 and 35, in that order."""
    p = col_of(pieces)
    return F.coalesce(
        (F.size(p) >= 3)
        & F.get(p, 0).startswith("8=")
        & F.get(p, 1).startswith("9=")
        & F.get(p, 2).startswith("35="),
        F.lit(False),
    )


def fix_well_formed(pieces) -> Column:
    """True when every piece is ``digits=text`` and the first three tags are 8, 9, 35."""
    p = col_of(pieces)
    return F.coalesce(
        (F.size(p) >= 3)
        & F.get(p, 0).startswith("8=")
        & F.get(p, 1).startswith("9=")
        & F.get(p, 2).startswith("35=")
        & F.forall(p, lambda x: x.rlike("^[0-9]+=")),
        F.lit(False),
    )


def fix_tag_value(text, tag: str, occurrence: str = "first") -> Column:
    """Value of the first (or last) field whose tag is exactly ``tag``; '' when absent.

    The text gets an SOH in front so that ``\\x01<tag>=`` anchors on a whole tag:
    135 or 6000 never count as 35 or 600.
    """
    framed = F.concat(F.lit(SOH), col_of(text))
    if occurrence == "first":
        pattern = f"{SOH}{tag}=([^{SOH}]*)"
    elif occurrence == "last":
        pattern = f"(?s).*{SOH}{tag}=([^{SOH}]*)"
    else:
        raise ValueError("occurrence must be 'first' or 'last'")
    return F.regexp_extract(framed, pattern, 1)


def fix_section(tag) -> Column:
    t = col_of(tag)
    return (
        F.when(t.isin(HEADER_TAGS), F.lit("header"))
        .when(t.isin(TRAILER_TAGS), F.lit("trailer"))
        .otherwise(F.lit("body"))
    )


def fix_field_array(pieces) -> Column:
    """array<struct<pos, section, tag, value>> in wire order (pos is 1-based)."""
    return F.transform(
        col_of(pieces),
        lambda p, i: F.struct(
            (i + 1).alias("pos"),
            fix_section(F.substring_index(p, "=", 1)).alias("section"),
            F.substring_index(p, "=", 1).alias("tag"),
            p.substr(F.instr(p, "=") + 1, F.lit(1 << 30)).alias("value"),
        ),
    )


def with_occurrence(fields) -> Column:
    """Add ``occurrence``: the 1-based count of the field's tag so far in the message."""
    return number_repeats(
        fields, "tag", "pos",
        lambda e, n: F.struct(
            e["pos"].alias("pos"), e["section"].alias("section"), e["tag"].alias("tag"), n.alias("occurrence"), e["value"].alias("value")
        ),
    )


def fix_xml(fields) -> Column:
    """``<message><header/><body/><trailer/></message>``: one ``<field tag="N">value</field>``
    per field of each section, in wire order; repeated tags stay separate elements."""
    f = col_of(fields)

    def section(name):
        items = F.transform(
            F.filter(f, lambda e: e["section"] == name),
            lambda e: F.concat(F.lit('<field tag="'), e["tag"], F.lit('">'), xml_escape_text(e["value"]), F.lit("</field>")),
        )
        return F.concat(F.lit(f"<{name}>"), F.array_join(items, ""), F.lit(f"</{name}>"))

    return F.concat(F.lit("<message>"), section("header"), section("body"), section("trailer"), F.lit("</message>"))


def _tags_alternation(tags) -> str:
    return "(?:" + "|".join(tags) + ")"


def fix_xml_from_text(text) -> Column:
    """The same XML as ``fix_xml``, built with three linear regular-expression
    passes over the escaped message instead of a lambda per field: one pass
    keeps the header fields, one the trailer fields, one the rest, and a
    final replace turns each ``<SOH>tag=value`` into a field element."""
    framed = F.concat(F.lit(SOH), xml_escape_text(fix_body(text)))
    header = _tags_alternation(HEADER_TAGS)
    trailer = _tags_alternation(TRAILER_TAGS)
    either = _tags_alternation(HEADER_TAGS + TRAILER_TAGS)
    keep_header = F.regexp_replace(framed, f"{SOH}(?!{header}=)[^{SOH}]*", "")
    keep_trailer = F.regexp_replace(framed, f"{SOH}(?!{trailer}=)[^{SOH}]*", "")
    keep_body = F.regexp_replace(framed, f"{SOH}{either}=[^{SOH}]*", "")

    def elements(kept):
        return F.regexp_replace(kept, f"{SOH}([0-9]+)=([^{SOH}]*)", '<field tag="$1">$2</field>')

    return F.concat(
        F.lit("<message><header>"), elements(keep_header), F.lit("</header><body>"), elements(keep_body),
        F.lit("</body><trailer>"), elements(keep_trailer), F.lit("</trailer></message>"),
    )


def _hex_digit_sum(hex_text: Column) -> Column:
    """Sum of the values of the hex digits in an upper-case hex string: each
    digit's count (length drop when it is removed) times its value."""
    total = F.lit(0).cast("long")
    for value, digit in enumerate("0123456789ABCDEF"):
        if value:
            count = F.length(hex_text) - F.length(F.replace(hex_text, F.lit(digit), F.lit("")))
            total = total + count.cast("long") * value
    return total


def utf8_byte_sum(text: Column) -> Column:
    """Sum of the UTF-8 bytes of a text, with compiled string functions only.

    With h the hex form of the bytes, every byte is 16 * high digit + low
    digit, so the sum is 16 * (digit sum of h) - 15 * (digit sum of the low
    digits), and the low digits are every second character of h."""
    h = F.hex(F.encode(text, "UTF-8"))
    low = F.regexp_replace(h, "(.)(.)", "$2")
    return _hex_digit_sum(h) * 16 - _hex_digit_sum(low) * 15


def fix_trailer_checks(text) -> Column:
    """struct<checksum_ok, length_ok> for a message (meaningful when well-formed).

    checksum_ok: the last field is tag 10 with a three-digit value equal to the
    sum of all UTF-8 bytes before that field, modulo 256.  length_ok: tag 9
    equals the byte count from after the SOH ending field 9 up to and including
    the SOH before that last field.  Both are false without a final tag 10."""
    body = fix_body(text)
    pieces = F.split(body, SOH, -1)
    last = F.element_at(pieces, -1)
    has_trailer = (F.size(pieces) >= 3) & last.startswith("10=")
    prefix = body.substr(F.lit(1), F.char_length(body) - F.char_length(last))
    value = last.substr(F.lit(4), F.lit(1 << 30))
    checksum_ok = value.rlike("^[0-9]{3}\\z") & (value.try_cast("int") == F.pmod(utf8_byte_sum(prefix), F.lit(256)))
    declared = F.get(pieces, 1).substr(F.lit(3), F.lit(1 << 30))
    counted = F.octet_length(prefix) - F.octet_length(F.get(pieces, 0)) - F.octet_length(F.get(pieces, 1)) - 2
    length_ok = declared.rlike("^[0-9]+\\z") & (declared.try_cast("decimal(38,0)") == counted)
    return F.struct(
        F.coalesce(has_trailer & checksum_ok, F.lit(False)).alias("checksum_ok"),
        F.coalesce(has_trailer & length_ok, F.lit(False)).alias("length_ok"),
    )
