"""Column expressions for ``{key}=value`` text messages (STV).

Each line holds one key in braces and a value.  ``Name[i]`` keys are array
entries, ``Obj.member`` keys are object members and anything else is a plain
property.  The message is parsed and grouped inside its own row, so converting
a message never shuffles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewire.functions.text import col_of, number_repeats, trim_control, xml_escape_attr

# XML 1.0 (fifth edition) Name production: NameStartChar then NameChar*.
_NAME_START = (
    ":A-Z_a-z\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{2FF}\\x{370}-\\x{37D}\\x{37F}-\\x{1FFF}"
    "\\x{200C}-\\x{200D}\\x{2070}-\\x{218F}\\x{2C00}-\\x{2FEF}\\x{3001}-\\x{D7FF}\\x{F900}-\\x{FDCF}"
    "\\x{FDF0}-\\x{FFFD}\\x{10000}-\\x{EFFFF}"
)
_NAME_CHAR = _NAME_START + "\\-.0-9\\x{B7}\\x{300}-\\x{36F}\\x{203F}-\\x{2040}"
XML_NAME_PATTERN = f"^[{_NAME_START}][{_NAME_CHAR}]*\\z"


def stv_lines(text) -> Column:
    """Split on LF only (CR stays), dropping the empty lines at the end.
    An empty text is one empty line; a text of only LFs has no lines."""
    t = col_of(text)
    stripped = F.regexp_replace(t, "\n+\\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\n", -1))
    )


def _line_ok(line: Column) -> Column:
    close = F.instr(line, "}")
    opening = F.instr(line, "{")
    return (close > 0) & ((opening == 0) | (opening < close))


def stv_lines_ok(lines) -> Column:
    """The line test: every line has a '}' and no '}' before its first '{'."""
    return F.forall(col_of(lines), _line_ok)


def _value_full(line: Column) -> Column:
    eq = F.instr(line, "=")
    return F.when(eq > 0, line.substr(eq + 1, F.lit(1 << 30)))


def _value(line: Column) -> Column:
    # The second piece of line.split("=") after dropping trailing empty pieces:
    # the text between the first and second '=', or null when nothing but '='
    # follows the first one.
    rest = _value_full(line)
    return F.when(rest.isNotNull() & (F.btrim(rest, F.lit("=")) != ""), F.substring_index(rest, "=", 1))


def line_key(line: Column) -> Column:
    """What stands between a line's braces."""
    opening = F.instr(line, "{")
    return line.substr(opening + 1, F.instr(line, "}") - opening - 1)


def stv_entry_array(lines) -> Column:
    """array<struct<line_no, kind, name, member, value, value_full>>, one per line."""

    def entry(line, i):
        key = line_key(line)
        bracket = F.instr(key, "[")
        dot = F.instr(key, ".")
        kind = F.when(bracket > 0, F.lit("array")).when(dot > 0, F.lit("object")).otherwise(F.lit("property"))
        name = (
            F.when(bracket > 0, key.substr(F.lit(1), bracket - 1))
            .when(dot > 0, key.substr(F.lit(1), dot - 1))
            .otherwise(key)
        )
        member = F.when((bracket == 0) & (dot > 0), key.substr(dot + 1, F.lit(1 << 30)))
        return F.struct(
            (i + 1).alias("line_no"),
            kind.alias("kind"),
            name.alias("name"),
            member.alias("member"),
            _value(line).alias("value"),
            _value_full(line).alias("value_full"),
        )

    return F.transform(col_of(lines), entry)


def stv_array_lines(entries) -> Column:
    """The array entries of a message, in line order."""
    return F.filter(col_of(entries), lambda e: e["kind"] == "array")


def number_within_name(array_lines) -> Column:
    """Add ``pos`` to each array entry: its arrival order within its array."""
    return number_repeats(
        array_lines, "name", "line_no",
        lambda e, n: F.struct(e["line_no"].alias("line_no"), e["name"].alias("name"), n.alias("pos"), e["value"].alias("value")),
    )


def stv_sorted_members(entries) -> Column:
    """Object member lines sorted by name, member, then line number."""
    return F.array_sort(
        F.transform(
            F.filter(col_of(entries), lambda e: e["kind"] == "object"),
            lambda e: F.struct(e["name"].alias("name"), e["member"].alias("member"), e["line_no"].alias("line_no"), e["value"].alias("value")),
        )
    )


def last_member_values(sorted_members) -> Column:
    """One entry per distinct (name, member): the last line's, in name and member order.

    Pass a column (not an expression): the array is read again inside the lambda.
    """
    ordered = col_of(sorted_members)
    n = F.size(ordered)
    return F.filter(
        ordered,
        lambda e, i: (i == n - 1)
        | (F.get(ordered, i + 1)["name"] != e["name"])
        | (F.get(ordered, i + 1)["member"] != e["member"]),
    )


def _last_member_value_missing(sorted_members: Column) -> Column:
    """True when some (name, member) has a null value on its last line.  A fold
    over the sorted members, so it reads the array once (safe inside filters)."""
    start = F.struct(
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("member"),
        F.lit(False).alias("prev_null"),
        F.lit(False).alias("bad"),
    )

    def step(acc, e):
        changed = F.coalesce((acc["name"] != e["name"]) | (acc["member"] != e["member"]), F.lit(False))
        return F.struct(
            e["name"].alias("name"),
            e["member"].alias("member"),
            e["value"].isNull().alias("prev_null"),
            (acc["bad"] | (acc["prev_null"] & changed)).alias("bad"),
        )

    return F.aggregate(sorted_members, start, step, lambda acc: acc["bad"] | acc["prev_null"])


def stv_reject_reason(lines_ok, entries, sorted_members) -> Column:
    """Why a text message cannot be converted to XML, or null when it can.

    Reads each array once, so it stays cheap when Catalyst copies it into a
    pushed-down filter."""
    ent = col_of(entries)
    bad_name = F.exists(ent, lambda e: e["kind"].isin("array", "object") & ~e["name"].rlike(XML_NAME_PATTERN))
    return (
        F.when(~col_of(lines_ok), F.lit("line without a closing brace, or '}' before '{'"))
        .when(F.exists(ent, lambda e: (e["kind"] == "array") & e["value"].isNull()), F.lit("array entry without a value"))
        .when(_last_member_value_missing(col_of(sorted_members)), F.lit("object member whose last value is empty"))
        .when(bad_name, F.lit("array or object name is not an XML name"))
    )


def stv_xml(entries, array_entries, members) -> Column:
    """Compact XML: properties in line order, then arrays, then objects, both by name."""
    ent = col_of(entries)
    arr = col_of(array_entries)
    mem = col_of(members)

    def prop(name, value):
        return F.concat(
            F.lit('<property name="'), xml_escape_attr(name), F.lit('" value="'),
            xml_escape_attr(trim_control(value)), F.lit('"/>'),
        )

    props = F.array_join(
        F.transform(F.filter(ent, lambda e: (e["kind"] == "property") & e["value"].isNotNull()), lambda e: prop(e["name"], e["value"])),
        "",
    )
    array_names = F.array_sort(F.array_distinct(F.transform(arr, lambda e: e["name"])))
    arrays = F.array_join(
        F.transform(
            array_names,
            lambda n: F.concat(
                F.lit("<"), n, F.lit(">"),
                F.array_join(
                    F.transform(
                        F.filter(arr, lambda e: e["name"] == n),
                        lambda e: F.concat(F.lit('<entry value="'), xml_escape_attr(trim_control(e["value"])), F.lit('"/>')),
                    ),
                    "",
                ),
                F.lit("</"), n, F.lit(">"),
            ),
        ),
        "",
    )
    object_names = F.array_distinct(F.transform(mem, lambda e: e["name"]))
    objects = F.array_join(
        F.transform(
            object_names,
            lambda n: F.concat(
                F.lit("<"), n, F.lit(">"),
                F.array_join(F.transform(F.filter(mem, lambda e: e["name"] == n), lambda e: prop(e["member"], e["value"])), ""),
                F.lit("</"), n, F.lit(">"),
            ),
        ),
        "",
    )
    return F.concat(F.lit("<message><data>"), props, arrays, objects, F.lit("</data></message>"))
