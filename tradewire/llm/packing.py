"""Training sequences of related documents, without padding.

Each document becomes a point: its tokens are counted in hashed buckets, and the
direction of that vector is projected to three dimensions.  A Hilbert curve
through the space puts near points near each other on one line.  Documents are
sorted along it and laid end to end, so neighbours share a sequence and only the
very last sequence can have room left.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.staging import by_value, stage
from tradewire.llm.token_files import binary_array, ids_of_texts, joined_ids, shard_starts
from tradewire.llm.tokenizing import tokenizer_path
from tradewire.llm.words import mix

by_value(__name__)

BUCKETS, DIMENSIONS, BITS = 256, 3, 10
ROWS_AT_ONCE = 512  # documents whose vectors a worker holds, with about thirty bytes a token


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each cell (a row of coordinates below ``2**bits``) on the
    Hilbert curve that visits every cell once, each next to the one before."""
    x = cells.T.astype(np.int64)
    n = len(x)
    # From the coarsest halving to the finest: mirror or swap axes so that each
    # sub-cube is entered where the one before was left.
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _curve_keys(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bucket = (mix(np.arange(1 << 16, dtype=np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    vectors = np.bincount(owner * BUCKETS + bucket[ids & 0xFFFF], minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS)
    vectors = vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
    projected = vectors @ np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    # The projections are about standard normal; the logistic curve spreads them.
    return hilbert_key(np.minimum((1 << BITS) - 1, (1 << BITS) / (1 + np.exp(-1.7 * projected))).astype(np.int64))


def _ids_with_keys(path: str, end_id: int):
    """Token ids and their places on the curve in one pass: as two steps on Spark
    they would keep two Python workers per core in memory, not one."""
    ids = ids_of_texts(path, end_id)

    def with_keys(batches):
        for batch in ids(batches):
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield part.append_column("key", pa.array(_curve_keys(*joined_ids(part))))

    return with_keys


def _with_places(batches):
    shard, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        if batch.num_rows:
            counts = joined_ids(batch)[1]
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield batch.append_column("shard", pa.array([shard] * len(counts), pa.int32())).append_column("before", pa.array(starts)).append_column("n_tokens", pa.array(counts))


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, counts = joined_ids(batch)
            place = batch.column("place").to_numpy()
            first, last = place // length, (place + counts - 1) // length
            pieces = last - first + 1
            owner = np.repeat(np.arange(len(counts)), pieces)
            sequence = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(place[owner], sequence * length)
            size = np.minimum((place + counts)[owner], (sequence + 1) * length) - begin
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(owner)),
                    "start": pa.array(begin - place[owner]),
                    "length": pa.array(size),
                    "ids": binary_array(ids.astype("<u4").view(np.uint8), np.concatenate([[0], np.cumsum(size)]) * 4),
                    "doc_tokens": pa.array(counts[owner]),
                    "sequence_id": pa.array(sequence),
                    "offset": pa.array(begin - sequence * length),
                }
            )

    return cut


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str = "", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into sequences of ``length`` tokens.

    Returns a row per piece of a document: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is its end id alone; repeated rows are packed each.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with_keys = _ids_with_keys(tokenizer or tokenizer_path("byte_bpe_50k.json"), end_id)
    ids = texts.mapInArrow(with_keys, "doc_id long, ids binary, width int, key long").withColumn("row", F.monotonically_increasing_id())
    ids = stage(spark, ids, "packing-ids")
    along = ids.repartitionByRange("key", "doc_id", "row").sortWithinPartitions("key", "doc_id", "row").select("doc_id", "ids", "width")
    placed = stage(spark, along.mapInArrow(_with_places, "doc_id long, ids binary, width int, shard int, before long, n_tokens long"), "packing-places")
    placed = placed.join(F.broadcast(shard_starts(placed)), "shard").select("doc_id", "ids", "width", (F.col("shard_start") + F.col("before")).alias("place"))
    return placed.mapInArrow(_cut(length), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
