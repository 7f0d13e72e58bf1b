"""Text helpers shared by the parsers, all built from JVM-side Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim() removes at both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Remove characters up to U+0020 from both ends (Spark's trim removes spaces only)."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def utf8_text(binary_col) -> Column:
    """Read bytes as UTF-8 text; invalid sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(col_of(binary_col).cast("string"))


def xml_escape_attr(c) -> Column:
    """Escape text for a double-quoted XML attribute: & first, then < > and "."""
    x = col_of(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    return F.replace(x, F.lit('"'), F.lit("&quot;"))


def xml_escape_text(c) -> Column:
    """Escape text for element content.  CR is written as a character reference
    because XML parsers turn a literal CR into LF."""
    x = col_of(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    return F.replace(x, F.lit("\r"), F.lit("&#13;"))


def drop_trailing_empty(arr) -> Column:
    """Drop the empty strings at the end of an array, as Java's String.split does."""
    a = col_of(arr)
    flags = F.reverse(F.transform(a, lambda x: x == F.lit("")))
    first_filled = F.array_position(flags, F.lit(False))
    keep = F.when(first_filled == 0, F.lit(0)).otherwise(F.size(a) - first_filled + 1)
    return F.slice(a, F.lit(1), keep.cast("int"))


def sha256_hex(c) -> Column:
    return F.sha2(col_of(c), 256)


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body's lambdas
    read it; a plain expression would be computed again for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def number_repeats(rows, key: str, place: str, build) -> Column:
    """``build(row, n)`` for each struct of an array, where ``n`` counts the rows with the
    same ``key`` so far in order of ``place``.

    The struct built must begin with ``place``, which orders the result.  Rows are sorted
    by key once and each run is numbered on its own, so long arrays cost little more
    than their sort."""
    by_key = F.array_sort(F.transform(col_of(rows), lambda r: F.struct(r[key].alias("key"), r[place].alias("place"), r.alias("row"))))

    def numbered(ordered, starts):
        def run(start, k):
            end = F.coalesce(F.get(starts, k + 1), F.size(ordered))
            return F.transform(F.slice(ordered, start + 1, end - start), lambda r, i: build(r["row"], i + 1))

        return F.array_sort(F.flatten(F.transform(starts, run)))

    def with_starts(ordered):
        n = F.size(ordered)
        begins = lambda i: (i >= 0) & (i < n) & ((i == 0) | (F.get(ordered, i - 1)["key"] != F.get(ordered, i)["key"]))
        return bound(F.filter(F.sequence(F.lit(0), n - 1), begins), lambda starts: numbered(ordered, starts))

    return bound(by_key, with_starts)
