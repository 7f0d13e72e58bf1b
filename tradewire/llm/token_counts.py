"""Token counts of whole texts, without keeping the ids.

Texts are cut at boundaries that no piece of the vocabulary crosses, so long
texts cost no more per character than short ones.  The different chunks of a
slice are encoded together, in batches of about equal size, and only their
lengths are kept.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.llm.staging import by_value, worker_state
from tradewire.llm.tokenizing import KEPT_CHARACTERS, KEPT_CHUNKS, chunked_tokenizer, tokenizer_path
from tradewire.llm.words import slices

by_value(__name__)

BATCH_BYTES = 256 << 10


def _balanced(texts: list[str], limit: int = BATCH_BYTES):
    """Batches of similar total length."""
    batch, size = [], 0
    for t in texts:
        batch.append(t)
        size += len(t)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceCounter:
    """Counts as ``sentencepiece`` encodes a text, without begin or end tokens.

    Its pieces hold white space only at their start, so one space between two
    visible Latin characters is a safe boundary: the word after it is encoded as
    at the start of a text.  Any other white space stays inside a chunk.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunks = re.compile("(?<=[!-~À-ɏ]) (?=[!-~À-ɏ])").split
        self.known: dict[str, int] = {}
        self.characters = 0

    def count(self, texts: list[str]) -> list[int]:
        chunks = [self.chunks(t) for t in texts]
        if len(self.known) > KEPT_CHUNKS or self.characters > KEPT_CHARACTERS:
            self.known.clear()
            self.characters = 0
        for batch in _balanced(list({c for found in chunks for c in found if c not in self.known})):
            self.known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))
            self.characters += sum(map(len, batch))
        known = self.known.__getitem__
        return [sum(map(known, found)) for found in chunks]


def _counter(path: str):
    if path.endswith(".model"):
        return worker_state(f"counter {path}", lambda: PieceCounter(path)).count
    tokenizer = chunked_tokenizer(path)
    return lambda texts: [len(ids) // tokenizer.dtype.itemsize for ids in tokenizer.encode(texts)]


def _lengths(path: str):
    def lengths(batches):
        count = _counter(path)
        for batch in batches:
            found = [n for _, part in slices(batch.column("text")) for n in count(part.to_pylist())]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(np.array(found, np.int64))})

    return lengths


def token_counts(documents: DataFrame, tokenizer: str = "", limit: int = 4096) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, n_bytes, n_tokens, over_limit)``.

    ``tokenizer`` is a ``.model`` or ``.json`` file, by default the 32k piece
    vocabulary of TOKENIZER_DIR.  Null counts as empty: no bytes, no tokens.
    """
    path = tokenizer or tokenizer_path("piece_bpe_32k.model")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(_lengths(path), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
