"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes is hashed, and of each ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost of equal ones.  So any passage of at least
``GRAM + WINDOW - 1`` bytes that two texts share leaves a common hash in both
fingerprints.  With grams of 8 and windows of 16 that takes 23 bytes, about four
words.  Case of A-Z is ignored.

A fingerprint is base64 text: for each kept hash five bytes, its 32 bits and the
distance from the position before, which a window bounds.
"""

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.llm.staging import by_value
from tradewire.llm.words import Hasher, slices, text_bytes

by_value(__name__)

GRAM = 8
WINDOW = 16  # a power of two below 256
PIECE_BYTES = 1 << 18  # texts hashed at once: a worker holds about fifty bytes for each
ENTRY = np.dtype([("hash", "<u4"), ("step", "u1")])


def winnow(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept (row, position, hash) of every text, positions in bytes.  A text
    shorter than a gram is one gram; an empty one keeps nothing."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    hasher = Hasher(data)
    grams = np.where(sizes > 0, np.maximum(sizes - GRAM + 1, 1), 0)
    row = np.repeat(np.arange(len(sizes)), grams)
    place = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams)
    start = offsets[:-1][row] + place
    hashes = hasher.of(start, np.minimum(start + GRAM, offsets[1:][row])) >> np.uint64(32)
    # The smallest value has the smallest hash and then the largest position.
    value = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(row), dtype=np.uint64))
    least, span = value.copy(), 1
    while span < WINDOW <= len(least):  # fewer grams in all have no whole window
        least[: len(least) - span] = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    whole = place + WINDOW <= grams[row]
    short = np.flatnonzero((grams > 0) & (grams < WINDOW))
    kept = least[whole]
    if len(short):  # a text with fewer grams than a window is one window
        first = (np.cumsum(grams) - grams)[short]
        bounds = np.stack([first, first + grams[short]], 1).ravel()
        kept = np.append(kept, np.minimum.reduceat(np.append(value, np.uint64(2**64 - 1)), bounds)[::2])
    at = (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int64)
    # Within a text the kept positions never go back, so equal ones are neighbours.
    at = np.sort(at[np.append(True, np.diff(at) != 0)[: len(at)]])
    return row[at], place[at], hashes[at].astype(np.uint32)


def fingerprints_of(texts: pa.Array) -> list[str]:
    found = []
    for _, part in slices(texts, PIECE_BYTES):
        row, position, hashes = winnow(part)
        entries = np.empty(len(row), ENTRY)
        entries["hash"] = hashes
        entries["step"] = np.where(np.append(True, np.diff(row) != 0), position, np.diff(position, prepend=0))
        bounds = np.searchsorted(row, np.arange(len(part) + 1))
        found += [base64.b64encode(entries[a:b].tobytes()).decode() for a, b in zip(bounds[:-1], bounds[1:])]
    return found


def read_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and byte positions of a fingerprint."""
    entries = np.frombuffer(base64.b64decode(text), ENTRY)
    return entries["hash"], np.cumsum(entries["step"], dtype=np.int64)


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    a, b = (set(read_fingerprint(x)[0].tolist()) for x in (a, b))
    return len(a & b) / len(a | b)


def likenesses(a: list[str | None], b: list[str | None]) -> pa.Array:
    return pa.array([None if x is None or y is None else _likeness(x, y) for x, y in zip(a, b)], pa.float64())


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column.  Null counts as empty, whose fingerprint
    is the empty string."""
    return pa.array(fingerprints_of(text), pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of hashes that two fingerprints have in common, 0 to 1; two empty
    fingerprints are alike, and null has no likeness."""
    return likenesses(a.to_pylist(), b.to_pylist())


COMPARED = T.StructType().add("fingerprint", T.StringType()).add("edited_fingerprint", T.StringType()).add("near_edited", T.DoubleType()).add("near_next", T.DoubleType())


@F.arrow_udf(COMPARED)
def compared(text: pa.Array, edited: pa.Array, next_text: pa.Array) -> pa.Array:
    """The fingerprints of a text and its edited version, and how alike the first is
    to the second and to another text's.  One step instead of several: each task
    then needs one Python worker, and no fingerprint goes from one to another."""
    own, changed = fingerprints_of(text), fingerprints_of(edited)
    near = likenesses(own, changed), likenesses(own, fingerprints_of(next_text))
    return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(changed, pa.string()), *near], COMPARED.names)
