"""Declared schemas of the inputs and outputs.  Sources never infer a schema."""

from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("guid", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("raw_message", T.BinaryType()),
        T.StructField("effective_date", T.StringType()),
        T.StructField("termination_date", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("path", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BARE_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

INDEX_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

# The seven FIX tags every FIX record carries: MsgType, SenderCompID,
# SendingTime, TransactTime, TradeDate, LegSymbol and LegSecurityType.
INDEXED_FIX_TAGS = ["35", "49", "52", "60", "75", "600", "609"]
FIX_TAG_COLUMNS = [f"tag{t}" for t in INDEXED_FIX_TAGS]

FIX_RECORD_COLUMNS = ["id", *FIX_TAG_COLUMNS, "xml_message", "raw_message"]
XML_TXT_RECORD_COLUMNS = [
    "id",
    "tradeId",
    "sourceId",
    "contentType",
    "xml_message",
    "raw_message",
    "effective_date",
    "termination_date",
]
DEAD_LETTER_COLUMNS = ["guid", "received_at", "path", "stage", "reason", "raw"]
OUTCOME_COLUMNS = ["guid", "received_at", "path", "outcome", "content_type"]
