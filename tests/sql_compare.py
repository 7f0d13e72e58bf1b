"""Compare a Spark result with a DuckDB query over the same Parquet tables,
as multisets of rows with values normalized across the two engines."""

import datetime
import decimal
import math

import duckdb


def duck_tables(folder: str, names) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _order(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def difference(spark_df, con, sql):
    """None when both sides hold the same rows, else a short description."""
    cols = spark_df.columns
    ours = sorted([tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()], key=_order)
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    theirs = sorted([tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()], key=_order)
    if ours == theirs:
        return None
    a, b = set(ours), set(theirs)
    return (
        f"spark={len(ours)} sql={len(theirs)} "
        f"only_spark={[r for r in ours if r not in b][:3]} only_sql={[r for r in theirs if r not in a][:3]}"
    )
