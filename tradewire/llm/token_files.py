"""Token ids of a corpus as compact files, in document order.

Ids are replaced by their frequency rank, so common tokens are small numbers,
and stored in one to four bytes each.  The byte lengths stand apart from the
values: a control byte holds the lengths of four numbers, so a reader looks them
up in a table of 256 rows and never branches on the data.

A corpus is a folder: ``tokens`` holds a row per document in ascending doc_id
order, file after file, ``ranks`` the id of each rank.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewire.llm.staging import by_value, release_memory, stage
from tradewire.llm.tokenizing import chunked_tokenizer, tokenizer_path
from tradewire.llm.words import slices

by_value(__name__)

TOKENS = "doc_id long, shard int, before long, n_tokens long, control binary, data binary"
#: The four lengths that a control byte stands for, two bits each.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cut bytes into binary values at ``ends`` (which begins with 0)."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encode(ranks: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of several documents, whose ranks are joined.  Each
    document starts a control byte of its own."""
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = -(-counts // 4)
    shift = np.repeat(np.cumsum(quads * 4 - counts) - (quads * 4 - counts), counts)
    codes = np.zeros(int(quads.sum()) * 4, np.uint8)
    codes[np.arange(len(ranks)) + shift] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    data = np.zeros(int(ends[-1]), np.uint8)
    for k in range(int(lengths.max(initial=0))):
        has = lengths > k
        data[ends[:-1][has] + k] = (ranks[has] >> (8 * k)) & 0xFF
    documents = np.concatenate([[0], np.cumsum(counts)])
    return binary_array(control, np.concatenate([[0], np.cumsum(quads)])), binary_array(data, ends[documents])


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks of one document."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    start = np.cumsum(lengths) - lengths
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    ranks = padded[start]
    for k in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, padded[start + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return ranks


def ids_of_texts(path: str, end_id: int):
    """What ``token_ids`` does with each batch of texts."""

    def ids(batches):
        tokenizer = chunked_tokenizer(path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            at = 0
            for _, part in slices(batch.column("text")):
                found = [x + end for x in tokenizer.encode(part.to_pylist())]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(at, len(part)), "ids": pa.array(found, pa.binary()), "width": pa.array([tokenizer.dtype.itemsize] * len(part), pa.int32())})
                at += len(part)
        release_memory()

    return ids


def token_ids(documents: DataFrame, path: str, end_id: int) -> DataFrame:
    """``(doc_id, ids, width)``: each whole text's ids and ``end_id`` as
    little-endian numbers of ``width`` bytes; null counts as empty."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(ids_of_texts(path, end_id), "doc_id long, ids binary, width int")


def joined_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch, joined, and the number of each document."""
    column = batch.column("ids").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    width = batch.column("width")[0].as_py()
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(f"<u{width}"), np.diff(offsets) // width


def _count_ids(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            found = np.bincount(joined_ids(batch)[0])
            size = max(len(found), len(counts))
            counts = np.pad(counts, (0, size - len(counts))) + np.pad(found, (0, size - len(found)))
    used = np.flatnonzero(counts)
    yield pa.record_batch({"id": pa.array(used.astype(np.int64)), "n": pa.array(counts[used])})


def _files(rank_of):
    def files(batches):
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, counts = joined_ids(batch)
            control, data = encode(rank_of.value[ids], counts)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "shard": pa.array([shard] * len(counts), pa.int32()), "before": pa.array(starts), "n_tokens": pa.array(counts), "control": control, "data": data}
            )

    return files


def write_token_files(spark: SparkSession, documents: DataFrame, path: str, tokenizer: str = "", end_id: int = 2) -> None:
    """Encode ``documents(doc_id, text)`` and write the files to a new folder.

    Every document ends with ``end_id``, so a null or empty text is that id
    alone.  Documents with a null id come first; rows with the same id stand
    next to each other.
    """
    ids = token_ids(documents, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id).withColumn("row", F.monotonically_increasing_id())
    ids = stage(spark, ids, "token-ids")
    # One row per token of the vocabulary, however large the corpus.
    counts = ids.mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ranked = [r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))]
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").write.parquet(f"{path}/ranks")
    ordered = ids.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    ordered.mapInArrow(_files(spark.sparkContext.broadcast(rank_of)), TOKENS).write.parquet(f"{path}/tokens")


def shard_starts(rows: DataFrame) -> DataFrame:
    """``(shard, shard_start)``: the tokens in all files before each; one row per
    file goes through the window."""
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    return totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))


def _read(ids_of):
    def read(batches):
        for batch in batches:
            found = []
            for control, data, n in zip(batch.column("control"), batch.column("data"), batch.column("n_tokens").to_pylist()):
                ranks = decode(np.frombuffer(control.as_buffer(), np.uint8), np.frombuffer(data.as_buffer(), np.uint8), n)
                found.append(ids_of.value[ranks].tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"), "n_tokens": batch.column("n_tokens"), "ids": pa.array(found, pa.binary())})

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a corpus: ``start`` counts the ids of
    all documents before, ``ids`` are little-endian unsigned 32-bit numbers."""
    ids_of = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    rows = spark.read.schema(TOKENS).parquet(f"{path}/tokens")
    rows = rows.join(F.broadcast(shard_starts(rows)), "shard").withColumn("start", F.col("shard_start") + F.col("before"))
    return rows.mapInArrow(_read(spark.sparkContext.broadcast(ids_of)), "doc_id long, start long, n_tokens long, ids binary")
