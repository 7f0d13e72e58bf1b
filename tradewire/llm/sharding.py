"""Shards of nearly equal size that never split a group of equal texts.

Longest processing time first: groups go in falling order of size to the shard
that holds least so far, which a heap gives.  Only groups of more than one
``PIECES``-th of all bytes are placed one by one, so there are fewer than
``PIECES`` of them.  The others are bundled by checksum into ``PIECES`` bundles, and
a bundle is placed like a group.  So the heap sees a bounded number of sizes
for any corpus, and the texts themselves are only read and written in place.
"""

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.staging import broadcast_if_small, stage

PIECES = 8192
FILE, ROW, GROUP, BUNDLE = "_shard_file", "_shard_row", "_shard_group", "_shard_bundle"
OWN, SHARED = "_shard_of_group", "_shard_of_bundle"


def text_size(text: str = "text"):
    """What a row counts for: the UTF-8 bytes of its text and one more."""
    return F.coalesce(F.octet_length(text).cast("long"), F.lit(0)) + 1


def least_loaded(sizes: dict, shards: int) -> dict:
    """Longest processing time first: which shard each item goes to."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _group():
    """Equal texts have equal keys; different texts that share one stay together too."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _placements(spark: SparkSession, documents: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """The shard of each large group, and that of each bundle."""
    sizes = documents.select(_group().alias("group"), text_size().alias("size"))
    groups = stage(spark, sizes.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / PIECES
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(PIECES))).alias("item")).agg(F.sum("size").alias("size"))
    placed = least_loaded({(r["large"], r["item"]): r["size"] for r in items.collect()}, shards)
    table = lambda kind, names: spark.createDataFrame([(item, shard) for (large, item), shard in placed.items() if large == kind], names)
    return table(True, f"{GROUP} long, {OWN} int"), table(False, f"{BUNDLE} long, {SHARED} int")


def write_shards(spark: SparkSession, documents: DataFrame, path: str, shards: int = 8) -> DataFrame:
    """Write ``documents`` as Parquet folders ``shard=0``, ``shard=1``, ... under the
    new folder ``path``, and return them as :func:`read_shards` does.

    A null text counts as an empty one.  Repeated rows all stay, in one shard.  Own
    columns named ``shard`` or ``slot`` give way to the new ones.  A table without
    rows gives no files and no rows.
    """
    documents = documents.drop("shard", "slot")
    groups, bundles = _placements(spark, documents, shards)
    keyed = documents.withColumn(GROUP, _group()).withColumn(BUNDLE, F.pmod(GROUP, F.lit(PIECES)))
    placed = keyed.join(F.broadcast(groups), GROUP, "left").join(F.broadcast(bundles), BUNDLE, "left")
    placed = placed.select(*(F.col(f"`{c}`") for c in documents.columns), F.coalesce(OWN, SHARED).alias("shard"))
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return read_shards(spark, path, placed.schema)


def read_shards(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, their place in it: shards
    are read file by file in the order of names, so places have no gaps."""
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.parquet(path).select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    earlier = Window.partitionBy("shard").orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", FILE).agg(F.count("*").alias("rows"))
    files = files.select(FILE, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return rows.join(broadcast_if_small(stage(spark, files, "shard-files")), FILE).withColumn("slot", F.col("before") + F.col(ROW)).drop(FILE, ROW, "before")
