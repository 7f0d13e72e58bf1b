"""Archive projections: comma-delimited lines of each record stream, and full
raw copies numbered after the copies already stored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.schemas import FIX_TAG_COLUMNS


def _joined(cols) -> Column:
    # Nulls are written as the text 'null'; '' stays empty.  No quoting, so a
    # comma inside a value shifts the later columns, as readers of this format expect.
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("null")) for c in cols])


def cleaned_raw(raw: Column) -> Column:
    """The raw text with every comma, CR and LF deleted (0x01 and the rest stay)."""
    return F.translate(F.coalesce(raw, F.lit("null")), ",\r\n", "")


def archive_fix_rows(fix: DataFrame) -> DataFrame:
    """(id, line, line_inline) for FIX records: id and the seven tags."""
    line = _joined(["id", *FIX_TAG_COLUMNS])
    return fix.select(
        "id", line.alias("line"), F.concat(line, F.lit(","), cleaned_raw(F.col("raw_message"))).alias("line_inline")
    )


def archive_xmltxt_rows(xml_txt: DataFrame) -> DataFrame:
    """(id, line, line_inline) for XML_TXT records: id, sourceId, contentType, tradeId."""
    line = _joined(["id", "sourceId", "contentType", "tradeId"])
    return xml_txt.select(
        "id", line.alias("line"), F.concat(line, F.lit(","), cleaned_raw(F.col("raw_message"))).alias("line_inline")
    )


def raw_copies(fix: DataFrame, xml_txt: DataFrame) -> DataFrame:
    """(stream, id, content, received_at): FIX keeps its raw text; XML_TXT keeps
    its XML form followed directly by the raw text."""
    f = fix.select(F.lit("FIX").alias("stream"), "id", F.col("raw_message").alias("content"), "received_at")
    x = xml_txt.select(
        F.lit("XML_TXT").alias("stream"), "id",
        F.concat(F.coalesce(F.col("xml_message"), F.lit("")), F.col("raw_message")).alias("content"), "received_at",
    )
    return f.unionByName(x)


def rank_within_groups(df: DataFrame, keys: list, order: list, partitions: int = None) -> DataFrame:
    """Add ``rank``: 1-based position of each row within its ``keys`` group in
    ``order``, computed without gathering a group into one task.

    Rows are range-partitioned on keys and order, so a hot group is cut into
    consecutive slices over several partitions.  Each slice is numbered
    locally; a small table with one count per (partition, group) gives every
    slice the number of rows of its group in earlier partitions, which is
    added to the local number."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sliced = df.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id())
    # Both sides of the join below need the same slices, and range partitioning
    # samples anew each time it runs, so the slices are stored once.
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order))).checkpoint()
    counts = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, ["_slice", *keys])
    return ranked.withColumn("rank", F.col("_offset") + F.col("_local")).drop("_slice", "_local", "_offset")


def _called(id_="id") -> Column:
    """Copies without an id are named ``null`` and share that text's numbers."""
    return F.coalesce(id_, F.lit("null")).alias("called")


def name_raw_copies(copies: DataFrame, numbers: DataFrame) -> DataFrame:
    """Name new copies, ordered by received_at then content, with the numbers from
    ``numbers(stream, called, next)`` on, or from 0.  Number 0 is the id itself and
    number t is ``id(t-1)``.

    The numbering is distributed (``rank_within_groups``), so an id with a very
    large number of copies is not numbered in a single task."""
    ranked = rank_within_groups(copies.select("*", _called()), ["stream", "called"], ["received_at", "content"])
    t = F.coalesce("next", F.lit(0)) + F.col("rank") - 1
    name = F.when(t == 0, F.col("called")).otherwise(F.concat(F.col("called"), F.lit("("), (t - 1).cast("string"), F.lit(")")))
    return ranked.join(numbers, ["stream", "called"], "left").select("stream", "id", name.alias("name"), "content", "received_at")


def next_numbers(named: DataFrame) -> DataFrame:
    """``(stream, called, next)``: the number after the greatest one among stored
    names.  Names of another form don't count."""
    called = named.select("stream", "name", _called())
    number = copy_number(F.col("name"), F.col("called"))
    return called.groupBy("stream", "called").agg((F.max(number) + 1).alias("next")).where("next is not null")


def number_raw_copies(copies: DataFrame, existing: DataFrame) -> DataFrame:
    """Name each new copy after the number of copies already stored for its
    (stream, id).  The stored side is reduced to one count per key before the join."""
    stored = existing.select("stream", _called()).groupBy("stream", "called").agg(F.count(F.lit(1)).alias("next"))
    return name_raw_copies(copies, stored)


def archive_raw_messages(fix: DataFrame, xml_txt: DataFrame, existing: DataFrame) -> DataFrame:
    """(stream, id, name, content) of the full copies of a batch of records
    (with ``received_at``), named after the copies already in ``existing``."""
    named = number_raw_copies(raw_copies(fix, xml_txt), existing.select("stream", "id"))
    return named.select("stream", "id", "name", "content")


def copy_number(name: Column, id_: Column) -> Column:
    """0 when the stored name is the id itself, n + 1 for ``id(n)``, else null."""
    suffix = F.substring(name, F.length(id_) + F.lit(1), F.length(name))
    digits = F.regexp_extract(suffix, r"^\((\d{1,18})\)$", 1)
    numbered = name.startswith(F.concat(id_, F.lit("("))) & (digits != "")
    return F.when(name == id_, F.lit(0).cast("long")).when(numbered, digits.cast("long") + F.lit(1))


def audit_raw_copies(raw: DataFrame) -> DataFrame:
    """(stream, id, name, bytes, written_at, copy_no, copies, numbering_ok) for
    each stored copy; see ``copy_number`` for how names are numbered."""
    copies = raw.select(
        "stream", "id", "name", F.octet_length("content").alias("bytes"), "written_at",
        copy_number(F.col("name"), F.col("id")).alias("copy_no"),
    )
    n = F.count(F.lit(1))
    per_id = copies.groupBy("stream", "id").agg(
        n.alias("copies"),
        (
            (F.count("copy_no") == n) & (F.countDistinct("copy_no") == n)
            & (F.min("copy_no") == 0) & (F.max("copy_no") == n - 1)
        ).alias("numbering_ok"),
    )
    per_id = per_id.withColumnsRenamed({"stream": "_stream", "id": "_id"})
    same = F.col("stream").eqNullSafe(F.col("_stream")) & F.col("id").eqNullSafe(F.col("_id"))
    return copies.join(per_id, same).select(
        "stream", "id", "name", "bytes", "written_at", "copy_no", "copies", "numbering_ok"
    )
