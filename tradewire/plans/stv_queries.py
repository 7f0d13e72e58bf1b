"""Reports over ``{key}=value`` text messages: lines, properties, arrays,
objects, the XML form and a catalogue of the keys in use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions import stv as stvf
from tradewire.functions.text import trim_control
from tradewire.operators.normalize import rows_where, txt_records, xml_records
from tradewire.plans.tables import parsed_envelopes
from tradewire.schemas import XML_TXT_RECORD_COLUMNS

PAYMENT_KEY = r"^(Amount|PayDate)\[([0-9]{1,9})\]\z"


def accepted_txt():
    return (F.col("outcome") == "XML_TXT") & (F.col("format") == "TXT")


def lines_pass():
    return F.col("decoded") & (F.col("format") == "TXT") & F.col("stv_lines_ok")


def _messages(parsed: DataFrame, condition, *cols) -> DataFrame:
    return rows_where(parsed, condition, F.col("guid").alias("id"), F.col("received_at"), *[F.col(c) for c in cols])


def entry_rows(parsed: DataFrame, condition=None) -> DataFrame:
    msgs = _messages(parsed, lines_pass() if condition is None else condition, "stv_entries")
    return msgs.select("id", "received_at", F.inline("stv_entries"))


def stv_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of each text message that passes the line test, with its
    key classed as array entry, object member or plain property."""
    return entry_rows(parsed_envelopes(spark, tables_dir)).select(
        "id", "received_at", "line_no", "kind", "name", "member", "value", "value_full"
    )


def stv_to_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XML form of every convertible text message."""
    p = parsed_envelopes(spark, tables_dir)
    xml = stvf.stv_xml(F.col("stv_entries"), F.col("stv_arrays"), F.col("stv_members"))
    return rows_where(p, accepted_txt(), F.col("guid").alias("id"), F.col("received_at"), xml.alias("xml_message"))


def _properties(parsed: DataFrame, full_values: bool) -> DataFrame:
    msgs = _messages(parsed, accepted_txt(), "stv_entries")
    field = "value_full" if full_values else "value"

    def keep(e):
        ok = (e["kind"] == "property") & e[field].isNotNull()
        return ok & (e[field] != "") if full_values else ok

    props = F.filter("stv_entries", keep)
    rows = msgs.select("id", "received_at", F.posexplode(props).alias("i", "e"))
    return rows.select(
        "id", "received_at", (F.col("i") + 1).alias("pos"), F.col("e.name").alias("name"),
        trim_control(F.col("e")[field]).alias("value"),
    )


def stv_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain properties of each convertible message in line order, without null values."""
    return _properties(parsed_envelopes(spark, tables_dir), full_values=False)


def stv_properties_full_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The property listing with the full-values option: the text after a second
    '=' is kept instead of cut."""
    return _properties(parsed_envelopes(spark, tables_dir), full_values=True)


def stv_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Name[i]`` entries grouped by name in arrival order (the written index is ignored)."""
    msgs = _messages(parsed_envelopes(spark, tables_dir), accepted_txt(), "stv_arrays")
    rows = msgs.select("id", "received_at", F.inline("stv_arrays"))
    return rows.select("id", "received_at", "name", "pos", trim_control(F.col("value")).alias("value"))


def stv_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Obj.member`` keys grouped by object; the last value of a repeated member wins."""
    msgs = _messages(parsed_envelopes(spark, tables_dir), accepted_txt(), "stv_members")
    rows = msgs.select("id", "received_at", F.inline("stv_members"))
    return rows.select("id", "received_at", "name", "member", trim_control(F.col("value")).alias("value"))


def normalize_txt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML_TXT records of the convertible text messages (contentType 'RAW')."""
    return txt_records(parsed_envelopes(spark, tables_dir)).select(*XML_TXT_RECORD_COLUMNS)


def normalize_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XML_TXT records of the XML messages, payload passed through (contentType 'XML')."""
    return xml_records(parsed_envelopes(spark, tables_dir)).select(*XML_TXT_RECORD_COLUMNS)


def stv_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys used across convertible text messages, by kind: in how many
    message rows, on how many lines, and how often without a value.

    Each message emits, in one linear pass over its own lines, one marker per
    distinct key (counting the message) and one per line (counting lines and
    null values); a single group-by with map-side partial sums adds them up."""
    msgs = _messages(parsed_envelopes(spark, tables_dir), accepted_txt(), "stv_entries")

    def key(e):
        return F.struct(e["kind"].alias("kind"), e["name"].alias("name"), e["member"].alias("member"))

    def mark(k, message, line, null):
        return F.struct(k.alias("k"), F.lit(message).alias("m"), F.lit(line).alias("l"), null.alias("n"))

    per_message = F.transform(F.array_distinct(F.transform("stv_entries", key)), lambda k: mark(k, 1, 0, F.lit(0)))
    per_line = F.transform("stv_entries", lambda e: mark(key(e), 0, 1, e["value"].isNull().cast("int")))
    marks = msgs.select(F.inline(F.concat(per_message, per_line)))
    return marks.groupBy(F.col("k.kind").alias("kind"), F.col("k.name").alias("name"), F.col("k.member").alias("member")).agg(
        F.sum("m").cast("long").alias("messages"),
        F.sum("l").cast("long").alias("lines"),
        F.sum("n").cast("long").alias("null_values"),
    )


def stv_truncated_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose stored value loses text because it is cut at a second '='."""
    rows = entry_rows(parsed_envelopes(spark, tables_dir))
    cut = (
        F.col("value_full").isNotNull()
        & (F.col("value_full") != "")
        & (F.col("value").isNull() | (F.col("value") != F.col("value_full")))
    )
    return rows.filter(cut).select("id", "received_at", "line_no", "kind", "name", "value", "value_full")


def trade_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment calendar: amount and pay date of every leg of every trade, from the
    trade's latest message.  A leg is the number in the keys ``Amount[i]`` and
    ``PayDate[i]``, of which the last line counts; text that is no amount or date
    gives null.

    Each message is parsed once into its few payment lines, and one aggregation picks
    the latest message of a trade."""
    def last_value(name):
        found = F.filter("stv_entries", lambda e: (e["kind"] == "property") & (e["name"] == name) & e["value"].isNotNull())
        return trim_control(F.try_element_at(found, F.lit(-1))["value"])

    def payment(line, i):
        key = stvf.line_key(line)
        return F.struct(
            F.regexp_extract(key, PAYMENT_KEY, 1).alias("field"), F.regexp_extract(key, PAYMENT_KEY, 2).alias("leg"),
            i.alias("line_no"), trim_control(F.get("stv_entries", i)["value"]).alias("value"),
        )

    lines = F.filter(F.transform("stv_lines", payment), lambda p: p["leg"] != "")
    columns = [last_value(name).alias(column) for name, column in (("TradeId", "trade_id"), ("Counterparty", "counterparty"), ("Status", "status"))]
    messages = rows_where(parsed_envelopes(spark, tables_dir), accepted_txt(), *columns, "received_at", "text", lines.alias("lines")).where("trade_id != ''")
    latest = messages.groupBy("trade_id").agg(F.max(F.struct("received_at", "text", "counterparty", "status", "lines")).alias("m"))
    legs = latest.select("trade_id", "m.counterparty", "m.status", F.inline("m.lines"))
    of = lambda field: F.max(F.when(F.col("field") == field, F.struct("line_no", "value")))["value"]
    legs = legs.groupBy("trade_id", F.col("leg").cast("int").alias("leg"), "counterparty", "status").agg(of("Amount").alias("amount"), of("PayDate").alias("pay_date"))
    return legs.select(
        "trade_id", "leg", "counterparty", "status",
        F.when(F.col("pay_date").rlike(r"^\d{4}-\d\d-\d\d\z"), F.col("pay_date").try_cast("date")).alias("pay_date"),
        F.when(F.col("amount").rlike(r"^-?\d{1,30}(\.\d{1,2})?\z"), F.col("amount").cast("decimal(38,2)")).alias("amount"),
    )
