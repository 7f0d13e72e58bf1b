"""Intermediate tables in the shared folder, and state kept by Python workers."""

import ctypes
import sys
import types

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.session import run_dir


def by_value(module: str) -> None:
    """Let the functions of a module travel to the Python workers by value, so
    executors need no installed copy of the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


by_value(__name__)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back: the
    lineage ends there, and a lost executor costs no recomputation."""
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def worker_state(key: str, make):
    """An object made once per Python worker process and kept between its tasks
    (functions sent by value get fresh module globals with every task)."""
    kept = sys.modules.setdefault("_tradewire_worker_state", types.ModuleType("state")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def release_memory() -> None:
    """Give what a finished task has freed back to the system.  Python workers stay
    while later stages run in the JVM beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table of short rows for broadcast when it has at most
    ``limit`` rows; beyond that the join shuffles as usual."""
    return F.broadcast(df) if df.count() <= limit else df


def lowest_hashes(df: DataFrame, key: str, rows: int, *ties: str) -> DataFrame:
    """The ``rows`` rows with the lowest hash of ``key``, a sample that stays the same
    however the table is divided.  Higher hashes are left out before sorting, so
    that the tasks together send about ``rows`` rows, not each of them."""
    share = 1.2 * rows / max(1, df.count())
    hashed = F.xxhash64(key)
    low = df.where(hashed < int(2**64 * share) - 2**63) if share < 1 else df
    return low.orderBy(hashed, *ties).limit(rows)
