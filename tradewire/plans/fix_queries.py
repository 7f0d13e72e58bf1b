"""FIX reports: fields, validation, tags, XML, legs, timings and sender counts.

All of them start from one parse of the landed envelopes.  Per-message work is
in-row; the only shuffles are the final group-bys, which aggregate partially on
the map side, so a hot sender or tag costs no more than any other key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.functions import fix as fixf
from tradewire.functions import fix_dictionary as fixd
from tradewire.operators.normalize import accepted_fix, fix_records, fix_tags, rows_where
from tradewire.operators import sinks
from tradewire.operators.archive import rank_within_groups
from tradewire.operators.republish import republish_value
from tradewire.operators.normalize import decode_envelopes, parse_envelopes
from tradewire.plans.tables import envelopes, parsed_envelopes, spread, table_path
from tradewire.session import run_dir
from tradewire.schemas import FIX_RECORD_COLUMNS
from tradewire.sources.landing import read_envelopes


def fix_field_rows(parsed: DataFrame) -> DataFrame:
    """One row per field of every well-formed FIX message row."""
    msgs = rows_where(
        parsed, accepted_fix(parsed), F.col("guid").alias("id"), F.col("received_at"),
        fixf.fix_field_array(F.col("fix_pieces")).alias("fields"),
    )
    return msgs.select("id", "received_at", F.inline(fixf.with_occurrence(F.col("fields")))).select(
        "id", "received_at", "pos", "section", "tag", "occurrence", "value"
    )


def fix_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed FIX message as a table of fields, in wire order, with
    sections and the running count of each repeated tag."""
    return fix_field_rows(parsed_envelopes(spark, tables_dir))


def fix_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each decoded FIX-routed row: can it be parsed, and are its declared
    body length and checksum right?  The flags are null when it cannot be parsed."""
    p = parsed_envelopes(spark, tables_dir)
    rows = rows_where(
        p, F.col("decoded") & (F.col("format") == "FIX"),
        F.col("guid").alias("id"), F.col("received_at"), F.col("fix_ok").alias("well_formed"), F.col("fix_text"),
    )
    checks = fixf.fix_trailer_checks(F.col("fix_text"))
    ok = F.col("well_formed")
    return rows.withColumn("checks", checks).select(
        "id", "received_at", "well_formed",
        F.when(ok, F.col("checks.checksum_ok")).alias("checksum_ok"),
        F.when(ok, F.col("checks.length_ok")).alias("length_ok"),
    )


def extract_tags(parsed: DataFrame, occurrence: str = "first") -> DataFrame:
    return rows_where(
        parsed, accepted_fix(parsed), F.col("guid").alias("id"), F.col("received_at"), *fix_tags(F.col("fix_text"), occurrence)
    )


def fix_extract_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven indexed tags of every well-formed message (first occurrence wins)."""
    return extract_tags(parsed_envelopes(spark, tables_dir))


def fix_extract_tags_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven indexed tags, taking the last occurrence of a repeated tag."""
    return extract_tags(parsed_envelopes(spark, tables_dir), "last")


def fix_to_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed FIX message rendered as header, body and trailer XML."""
    p = parsed_envelopes(spark, tables_dir)
    return rows_where(
        p, accepted_fix(p), F.col("guid").alias("id"), F.col("received_at"),
        fixf.fix_xml_from_text(F.col("fix_text")).alias("xml_message"),
    )


def normalize_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column FIX stream."""
    return fix_records(parsed_envelopes(spark, tables_dir)).select(*FIX_RECORD_COLUMNS)


def normalize_fix_strict(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Normalization in strict mode: a FIX message with a wrong checksum or body
    length is written to the dead letters instead of the FIX table.  Writes
    all tables; returns the FIX table."""
    out = output or run_dir(spark, "normalize_fix_strict")
    sinks.ingest_batch(decode_envelopes(spread(spark, envelopes(spark, tables_dir))), out, strict=True)
    return sinks.read_tables(spark, out, "FIX").select(*FIX_RECORD_COLUMNS)


def fix_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legs of each message: the n-th LegSymbol (600) paired with the n-th
    LegSecurityType (609)."""
    p = parsed_envelopes(spark, tables_dir)
    msgs = rows_where(
        p, accepted_fix(p), F.col("guid").alias("id"), F.col("received_at"),
        fixf.fix_field_array(F.col("fix_pieces")).alias("fields"),
    )
    msgs = msgs.select(
        "id", "received_at",
        F.filter("fields", lambda f: f["tag"] == "600").alias("symbols"),
        F.filter("fields", lambda f: f["tag"] == "609").alias("types"),
    )
    legs = F.transform(
        "symbols",
        lambda s, i: F.struct(
            (i + 1).alias("leg_no"),
            s["value"].alias("leg_symbol"),
            F.try_element_at(F.col("types"), i + 1)["value"].alias("leg_security_type"),
        ),
    )
    return msgs.select("id", "received_at", F.inline(legs))


def fix_tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag occurs across good messages and how often it repeats
    within one.  A field whose occurrence is 1 marks a message holding the tag,
    and the largest occurrence is the most repeats in one message, so one
    group-by over the fields answers all three counts."""
    fields = fix_field_rows(parsed_envelopes(spark, tables_dir))
    usage = fields.groupBy("tag").agg(
        F.count(F.when(F.col("occurrence") == 1, 1)).alias("messages"),
        F.count(F.lit(1)).alias("occurrences"),
        F.max("occurrence").cast("int").alias("max_per_message"),
    )
    return usage.select("tag", fixf.fix_section(F.col("tag")).alias("section"), "messages", "occurrences", "max_per_message")


_FIX_TIME = r"^([0-9]{4})([0-9]{2})([0-9]{2})-([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]{1,6})?\z"


def fix_timestamp(text) -> F.Column:
    """A FIX UTCTimestamp (yyyyMMdd-HH:mm:ss with 0 to 6 fraction digits) as a
    timestamp; null for anything else, impossible dates included."""
    t = F.col(text) if isinstance(text, str) else text

    def part(i):
        return F.regexp_extract(t, _FIX_TIME, i)

    seconds = F.concat(part(6), F.when(part(7) == "", F.lit("")).otherwise(part(7))).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"), part(5).cast("int"),
        seconds, F.lit("UTC"),
    )
    return F.when(t.rlike(_FIX_TIME), ts)


def fix_date(text) -> F.Column:
    """A FIX LocalMktDate (yyyyMMdd) as a date; null for anything else."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def sending_times(parsed: DataFrame) -> DataFrame:
    tags = extract_tags(parsed)
    return tags.select(
        "id", "received_at", "tag49",
        fix_timestamp("tag52").alias("sending_time"),
        fix_timestamp("tag60").alias("transact_time"),
        fix_date("tag75").alias("trade_date"),
    )


def fix_sending_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SendingTime, TransactTime and TradeDate of every good message as typed values."""
    return sending_times(parsed_envelopes(spark, tables_dir)).drop("tag49")


def delays(parsed: DataFrame) -> DataFrame:
    """Seconds from the sender's SendingTime to arrival, per good message row."""
    t = sending_times(parsed).filter(F.col("sending_time").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("sending_time")) / F.lit(1_000_000.0)
    return t.withColumn("delay", delay)


def fix_counts_by_sender_type_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per sender, message type and trade date; every delivery counts."""
    tags = extract_tags(parsed_envelopes(spark, tables_dir))
    return tags.groupBy("tag49", "tag35", "tag75").agg(F.count(F.lit(1)).alias("messages"))


def late_fix_messages(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Good FIX messages that landed more than ``threshold_seconds`` after their SendingTime."""
    d = delays(parsed_envelopes(spark, tables_dir))
    return d.filter(F.col("delay") > threshold_seconds).select(
        "id", "tag49", "received_at", "sending_time", F.col("delay").alias("delay_seconds")
    )


def fix_latency_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: messages and the least, mean and greatest arrival delay."""
    d = delays(parsed_envelopes(spark, tables_dir))
    return d.groupBy("tag49").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("delay").alias("min_delay"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def fix_latency_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per sender: approximate median, 95th and 99th percentile of the delay.
    ``percentile_approx`` keeps a bounded sketch per sender and returns actual
    delays whose rank is within messages / accuracy of the exact rank."""
    d = delays(parsed_envelopes(spark, tables_dir))
    q = d.groupBy("tag49").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return q.select("tag49", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def top_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most good FIX messages."""
    tags = extract_tags(parsed_envelopes(spark, tables_dir))
    counts = tags.groupBy("tag49").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("tag49").asc()).limit(k)
    # The window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("tag49").asc()))
    return top.select(rank.alias("rank"), "tag49", "messages")


def _field_messages(parsed: DataFrame) -> DataFrame:
    return rows_where(
        parsed, accepted_fix(parsed), F.col("guid").alias("id"), F.col("received_at"),
        fixf.fix_field_array(F.col("fix_pieces")).alias("fields"),
    )


def fix_dictionary_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each good FIX message checked against a FIX 4.4 dictionary subset:
    required header, body (per MsgType) and trailer fields that are missing,
    fields whose value does not fit the field's type, and repeating groups
    whose NumInGroup does not match the instances present.  ``valid`` is null for
    a message without errors whose type has no list of required fields here."""
    msgs = _field_messages(parsed_envelopes(spark, tables_dir))
    msgs = msgs.withColumn("tags", F.transform("fields", lambda f: f["tag"])).withColumn(
        "msg_type", F.try_element_at(F.filter("fields", lambda f: f["tag"] == "35"), F.lit(1))["value"]
    )
    checked = msgs.select(
        "id", "received_at", "msg_type",
        fixd.missing_required(F.col("tags"), F.col("msg_type")).alias("missing_fields"),
        F.array_distinct(fixd.badly_typed(F.col("fields"))).alias("bad_types"),
        fixd.group_count_errors(F.col("fields")).alias("group_errors"),
    )
    clean = (F.size("missing_fields") == 0) & (F.size("bad_types") == 0) & (F.size("group_errors") == 0)
    return checked.withColumn("valid", F.when(~clean, F.lit(False)).when(fixd.type_checked(F.col("msg_type")), F.lit(True)))


def fix_repeating_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeating groups (legs, related symbols, parties, allocations, sides) of
    every good FIX message as nested records: one row per group instance, with
    the group's declared count and the instance's fields in wire order."""
    msgs = _field_messages(parsed_envelopes(spark, tables_dir))
    return msgs.select("id", "received_at", F.inline(fixd.group_instances(F.col("fields"))))


def fix_integrity_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender of well-formed FIX messages: messages, and how many carry a
    wrong checksum or a wrong declared body length (counterparties whose
    engines need attention)."""
    p = parsed_envelopes(spark, tables_dir)
    rows = rows_where(
        p, accepted_fix(p), fixf.fix_tag_value(F.col("fix_text"), "49").alias("tag49"), F.col("fix_text"),
    )
    checks = rows.withColumn("c", fixf.fix_trailer_checks(F.col("fix_text")))
    return checks.groupBy("tag49").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("c.checksum_ok"), 1)).alias("bad_checksum"),
        F.count(F.when(~F.col("c.length_ok"), 1)).alias("bad_length"),
    )


def session_messages(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    """Good messages of the FIX sessions: guid, sender, target and number (tag 34), null
    where it isn't 1 to 18 digits."""
    parsed = parse_envelopes(spread(spark, read_envelopes(spark, table_path(tables_dir, "fix_sessions"))))
    value = lambda tag: fixf.fix_tag_value(F.col("fix_text"), tag)
    rows = rows_where(
        parsed, accepted_fix(parsed), F.col("guid"), F.coalesce(value("49"), F.lit("")).alias("sender"),
        F.coalesce(value("56"), F.lit("")).alias("target"), value("34").alias("number"), *extra,
    )
    return rows.withColumn("number", F.when(F.col("number").rlike("^[0-9]{1,18}\\z"), F.col("number")).try_cast("long"))


SEQUENCE_BLOCK = 100_000


def fix_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message sequence numbers (tag 34) that are missing or repeated per sender
    and target, to find lost or replayed messages.

    Numbers are compared within blocks of ``SEQUENCE_BLOCK``, then block by
    block, so a pair that sends most of the messages is spread over tasks."""
    rows, pair = session_messages(spark, tables_dir), ["sender", "target"]
    seen = rows.where("number is not null")
    # Distinct ids are counted from one row per id, not gathered per number.
    per_id = seen.groupBy(*pair, "number", "guid").agg(F.count(F.lit(1)).alias("n"))
    numbers = per_id.groupBy(*pair, "number").agg(F.sum("n").alias("deliveries"), F.count("guid").alias("ids"))
    numbers = numbers.withColumn("block", F.floor(F.col("number") / SEQUENCE_BLOCK))
    repeated = numbers.where("deliveries > 1").select(
        *pair, F.lit("repeated").alias("kind"), F.col("number").alias("first_seq"), F.col("number").alias("last_seq"), "deliveries", "ids"
    )
    inside = numbers.select(*pair, "number", F.lead("number").over(Window.partitionBy(*pair, "block").orderBy("number")).alias("next"))
    ends = numbers.groupBy(*pair, "block").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    between = ends.select(*pair, F.col("high").alias("number"), F.lead("low").over(Window.partitionBy(*pair).orderBy("block")).alias("next"))
    missing = inside.union(between).where("next > number + 1").select(
        *pair, F.lit("missing").alias("kind"), (F.col("number") + 1).alias("first_seq"), (F.col("next") - 1).alias("last_seq"),
        F.lit(0).cast("long").alias("deliveries"), F.lit(0).cast("long").alias("ids"),
    )
    return missing.union(repeated)


def republish_fix_in_order(spark: SparkSession, tables_dir: str, output: str = "") -> DataFrame:
    """Republish each message number of a FIX session once, from its earliest delivery,
    in order of number; returns what was sent.

    The ``outbox`` is sorted by sender, target and position across its files.  Messages
    without a usable number go to ``quarantine``.  Deliveries are reduced to one before the
    XML is rendered, and a busy session is numbered in slices over several tasks."""
    out = output or run_dir(spark, "republish_fix_in_order")
    messages = session_messages(spark, tables_dir, F.col("received_at"), F.col("text"))
    sinks.write_batch(messages.where("number is null").drop("number"), f"{out}/quarantine", 0)
    pair = ["sender", "target"]
    # The text is compared last, so equal deliveries give the same message in every run.
    delivery = F.struct("received_at", F.col("guid").isNull().alias("no_id"), F.col("guid").alias("id"), "text")
    first = messages.where("number is not null").groupBy(*pair, "number").agg(F.min(delivery).alias("first"))
    placed = rank_within_groups(first, pair, ["number"]).select(*pair, "number", F.col("rank").cast("long").alias("position"), "first.*")
    in_order = placed.repartitionByRange(*pair, "position").sortWithinPartitions(*pair, "position")
    value = republish_value(fixf.fix_xml_from_text(F.col("text")), F.col("text"))
    sent = [*pair, "number", "position", "id", "received_at"]
    sinks.write_batch(in_order.select(*sent, value.alias("value")), f"{out}/outbox", 0)
    return sinks.read_tables(spark, out, "outbox").select(*sent)
