"""Bulk-request files on a file system that driver and executors share as a folder.

Hadoop starts a process for each local file it creates, to set the file's rights, and
its readers and writers take every file's name through the driver.  A small bulk costs
far less than that, so here the tasks write, move and read plain files themselves.
"""

import os
import shutil
import sys
import uuid
import zlib
from contextlib import suppress
from glob import escape, glob
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The functions of this module travel to the Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_AT_ONCE = 200
NO_NAME = "__HIVE_DEFAULT_PARTITION__"  # as Spark calls the folder of a null


def _write(staging: str, bulk_size: int):
    def write(batches):
        # A task that is run again has a new folder; only that of its successful run is moved.
        folder, task, bulks, waiting = f"{staging}/{uuid.uuid4().hex}", TaskContext.get().partitionId(), 0, {}

        def put(index_name):
            into = f"{folder}/index_name={NO_NAME if index_name is None else quote(index_name, safe=' ')}"
            if not bulks or not os.path.isdir(into):
                os.makedirs(into, exist_ok=True)
            with open(f"{into}/part-{task:05d}-{bulks:07d}.txt", "xb") as file:
                file.write(b"\n".join([*waiting.pop(index_name), b""]))

        for batch in batches:
            for index_name, lines in zip(batch.column("index_name").to_pylist(), batch.column("value").to_pylist()):
                bulk = waiting.setdefault(index_name, [])
                bulk.append(lines)
                if len(bulk) == bulk_size:
                    put(index_name)
                    bulks += 1
        for index_name in list(waiting):
            put(index_name)
            bulks += 1
        if bulks:
            yield pa.record_batch({"folder": [folder]})

    return write


def _move(out: str):
    def move(folders):
        for folder in folders:
            for index in os.listdir(folder):
                os.makedirs(f"{out}/{index}", exist_ok=True)
                for name in os.listdir(f"{folder}/{index}"):
                    with suppress(FileNotFoundError):  # an earlier run of this task has moved it
                        os.rename(f"{folder}/{index}/{name}", f"{out}/{index}/{name}")

    return move


def write_bulks(lines: DataFrame, base: str, out: str, bulk_size: int) -> None:
    """Replace the folder ``out``, which is in ``base``, by files of at most ``bulk_size``
    rows of ``lines(index_name, value)``, in a folder per index."""
    spark, staging = lines.sparkSession, f"{base}/_bulks-{uuid.uuid4().hex}"
    rows = lines.select("index_name", lines["value"].cast("binary").alias("value"))
    folders = [r["folder"] for r in rows.mapInArrow(_write(staging, bulk_size), "folder string").collect()]
    nothing = spark.createDataFrame([], "index_name string, value string").write.mode("overwrite").partitionBy("index_name")
    nothing.option("partitionOverwriteMode", "static").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"file://{out}")
    if folders:
        spark.sparkContext.parallelize(folders, len(folders)).foreachPartition(_move(out))
        shutil.rmtree(staging)
    open(f"{out}/_SUCCESS", "wb").close()


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            index_name = unquote(row["folder"].rpartition("index_name=")[2])
            with os.scandir(row["folder"]) as entries:
                mine = (e.path for e in entries if e.name.startswith("part-") and zlib.crc32(e.name.encode()) % row["shares"] == row["share"])
                for paths in batched(mine, FILES_AT_ONCE):
                    texts = []
                    for path in paths:
                        with open(path, "rb") as file:
                            texts.append(file.read())
                    yield pa.record_batch({"index_name": pa.array([None if index_name == NO_NAME else index_name] * len(texts), pa.string()), "value": pa.array(texts, pa.binary())})


def read_bulks(spark: SparkSession, base: str) -> DataFrame:
    """``(index_name, value)``: the whole text of each bulk file of all batches in ``base``.
    The files of a folder are shared out by name, so no task has to know them all."""
    folders, tasks = sorted(glob(f"{escape(base)}/batch_id=*/index_name=*")), 4 * spark.sparkContext.defaultParallelism
    shares = max(1, tasks // max(1, len(folders)))
    parts = [(folder, share, shares) for folder in folders for share in range(shares)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(parts, max(1, min(tasks, len(parts)))), "folder string, share int, shares int")
    return rows.mapInArrow(_read, "index_name string, value binary").selectExpr("index_name", "cast(value AS string) AS value")
