"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

The bytes of all texts of a slice are hashed together: with ``S`` the running
sum of ``value(byte) * BASE**position`` (modulo 2**64), the hash of the bytes
from ``a`` to ``b`` is ``(S[b] - S[a]) / BASE**a``.  So words cost a few numpy
passes over the bytes and no Python object each.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tradewire.llm.staging import by_value, worker_state

by_value(__name__)

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20
HASHED_BYTES = 1 << 18  # longer slices, such as one very long text, are hashed piece by piece
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    row: np.ndarray  # index of the text within the slice, ascending
    start: np.ndarray  # first byte within the slice
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and its inverse to the powers below ``n``.  A worker keeps those
    that one piece needs; only a single word longer than that takes more."""

    def make(n):
        up, down = (np.full(n, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
        up[0] = down[0] = 1
        return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)

    kept = worker_state("powers", lambda: make(2 * HASHED_BYTES))
    return kept if n <= 2 * HASHED_BYTES else make(n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, joined, and where each text begins
    (one more offset than texts).  Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Cut a column into runs of texts of about ``limit`` bytes; a longer text is
    a run of its own.  Yields (first row, rows)."""
    sizes = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


class Hasher:
    """Hashes of any byte ranges of one slice of texts."""

    def __init__(self, data: np.ndarray):
        self.data = data

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per range; ``start`` ascends."""
        found = np.empty(len(start), np.uint64)
        values = worker_state("byte values", _byte_values)
        at = 0
        while at < len(start):
            first = start[at]
            to = int(np.searchsorted(start, first + HASHED_BYTES))
            a, b = start[at:to] - first, end[at:to] - first
            size = int(b.max())
            up, down = _powers(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[first : first + size]] * up[:size], out=sums[1:])
            found[at:to] = mix((sums[b] - sums[a]) * down[a])
            at = to
        return found

    def beginnings(self, start: np.ndarray, end: np.ndarray, lengths: tuple[int, ...]):
        """For each of the ascending ``lengths``, which ranges are longer, and the
        hashes of that many of their first bytes, as :meth:`of` gives them."""
        values, up = worker_state("byte values", _byte_values), _powers(lengths[-1])[0]
        which, sums, done = np.arange(len(start)), np.zeros(len(start), np.uint64), 0
        for n in lengths:
            longer = end[which] - start[which] > n
            which, sums = which[longer], sums[longer]
            for j in range(done, n):
                sums += values[self.data[start[which] + j]] * up[j]
            done = n
            yield which, mix(sums)


def _word_bounds(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than ``separators`` begins and ends."""
    split = np.zeros(256, bool)
    split[list(separators)] = True
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~split[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's first byte starts a word even if the text before ends in one
    return np.flatnonzero(inside & (~before | first)), np.flatnonzero(before & (~inside | first))


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, hasher_too: bool = False):
    """The words of every text: runs of bytes other than ``separators``."""
    data, offsets = text_bytes(texts)
    start, end = _word_bounds(data, offsets, separators)
    hasher = Hasher(data)
    found = Words(np.searchsorted(offsets, start, "right") - 1, start, end, hasher.of(start, end))
    return (found, hasher) if hasher_too else found


def words_per_text(texts: pa.Array, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """How many words each text has, without hashing them."""
    data, offsets = text_bytes(texts)
    return np.diff(np.searchsorted(_word_bounds(data, offsets, separators)[0], offsets))


def shingle_sets(texts: pa.Array, k: int):
    """Yields each text's distinct shingles of ``k`` words as a sorted array of
    hashes.  A text of fewer words has its whole word sequence as one shingle; a
    text without words has none."""
    multipliers = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    for _, part in slices(texts):
        words = words_of(part)
        n = max(0, len(words.hash) - k + 1)
        joined = np.zeros(n, np.uint64)
        for j in range(k):
            joined += words.hash[j : n + j] * multipliers[j]
        joined = mix(joined)
        bounds = np.searchsorted(words.row, np.arange(len(part) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= k:
                found = np.sort(joined[a : b - k + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                short = (words.hash[a:b] * multipliers[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short]))
            else:
                yield np.empty(0, np.uint64)
