"""Every query that has reference SQL returns what that SQL returns, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import datetime

import pytest
from pyspark.sql import types as T

from tests.sql_compare import difference, duck_tables
from tradewire.operators.archive import audit_raw_copies
from tradewire.plans import envelope_queries as env_q
from tradewire.plans import jobs
from tradewire.plans import kafka_queries as kafka_q
from tradewire.plans import sink_queries as sink_q

TABLES = ["envelopes", "kafka_records", "archive_lines", "raw_archive", "index_snapshot"]

CASES = {
    "read_envelopes": (env_q.read_envelopes, env_q.READ_ENVELOPES_SQL),
    "route_by_type": (env_q.route_by_type, env_q.ROUTE_BY_TYPE_SQL),
    "message_mix_by_path": (env_q.message_mix_by_path, env_q.MESSAGE_MIX_BY_PATH_SQL),
    "unexpected_types": (env_q.unexpected_types, env_q.UNEXPECTED_TYPES_SQL),
    "envelope_date_quality": (env_q.envelope_date_quality, env_q.ENVELOPE_DATE_QUALITY_SQL),
    "duplicate_guid_report": (env_q.duplicate_guid_report, env_q.DUPLICATE_GUID_REPORT_SQL),
    "union_paths": (env_q.union_paths, env_q.UNION_PATHS_SQL),
    "read_kafka_records": (kafka_q.read_kafka_records, kafka_q.READ_KAFKA_RECORDS_SQL),
    "read_archive_fix": (sink_q.read_archive_fix, sink_q.READ_ARCHIVE_FIX_SQL),
    "read_archive_xmltxt": (sink_q.read_archive_xmltxt, sink_q.READ_ARCHIVE_XMLTXT_SQL),
    "archive_shifted_lines": (sink_q.archive_shifted_lines, sink_q.ARCHIVE_SHIFTED_LINES_SQL),
    "archive_counts_by_trade_date": (sink_q.archive_counts_by_trade_date, sink_q.ARCHIVE_COUNTS_FROM_LINES_SQL),
    "index_duplicate_docs": (sink_q.index_duplicate_docs, sink_q.INDEX_DUPLICATE_DOCS_SQL),
    "search_index_hits": (sink_q.search_index_hits, sink_q.SEARCH_INDEX_HITS_SQL),
    "search_index_facets": (sink_q.search_index_facets, sink_q.SEARCH_INDEX_FACETS_SQL),
    "raw_archive_audit": (sink_q.raw_archive_audit, sink_q.RAW_ARCHIVE_AUDIT_SQL),
    "throughput_by_window": (jobs.throughput_by_window, jobs.THROUGHPUT_BY_WINDOW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    query, sql = CASES[name]
    diff = difference(query(spark, tables), duck_tables(tables, TABLES), sql)
    assert diff is None, diff


RAW_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def test_raw_archive_audit_numbering(spark):
    at = datetime.datetime(2026, 1, 1)
    rows = [
        # A complete run: the id, then id(0), id(1).
        ("FIX", "a", "a", "x", at), ("FIX", "a", "a(0)", "xy", at), ("FIX", "a", "a(1)", "é", at),
        # The same id in the other stream is its own run.
        ("XML_TXT", "a", "a(0)", "", at),
        # A repeated name.
        ("FIX", "b", "b", "x", at), ("FIX", "b", "b", "x", at),
        # A name of another id, and a suffix that is not a number.
        ("FIX", "c", "c", "x", at), ("FIX", "c", "d(0)", "x", at), ("FIX", "c", "c(x)", "x", at),
        # Null id and null content.
        ("FIX", None, "n", None, at),
    ]
    got = {
        (r["stream"], r["id"], r["name"]): (r["bytes"], r["copy_no"], r["copies"], r["numbering_ok"])
        for r in audit_raw_copies(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    }
    assert got[("FIX", "a", "a")] == (1, 0, 3, True)
    assert got[("FIX", "a", "a(0)")] == (2, 1, 3, True)
    assert got[("FIX", "a", "a(1)")] == (2, 2, 3, True)
    assert got[("XML_TXT", "a", "a(0)")] == (0, 1, 1, False)
    assert got[("FIX", "b", "b")] == (1, 0, 2, False)
    assert got[("FIX", "c", "d(0)")] == (1, None, 3, False)
    assert got[("FIX", "c", "c(x)")] == (1, None, 3, False)
    assert got[("FIX", None, "n")] == (None, None, 1, False)
    assert len(got) == 9
