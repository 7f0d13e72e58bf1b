"""Spelling variants: rare words beside a frequent one that is a letter away.

One letter inserted, deleted or replaced changes a word's multiset of letters by
two at most.  As a binary vector, a multiset has a dimension for a letter's first
occurrence, one for its second, and so on; two words can then only be near if
their vectors differ in at most two dimensions.

Those pairs are found by partition and enumeration: the dimensions are dealt to
``PARTS`` parts.  Two differences touch two parts at most, so near words agree in
all others.  Each word gets a signature for every way of leaving two parts out,
words meet on equal signatures, and the words themselves are compared last.
"""

import re
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.staging import by_value, stage
from tradewire.llm.words import mix

by_value(__name__)

PARTS = 7
#: Letters in Latin-1 bytes, A-Z lower-cased.
LETTERS = b"a-z\xc0-\xff"
PIECE = 1 << 20  # characters of a text counted at once
KEPT_WORDS = 300_000  # different words a task counts before it passes them on


def _pieces(text: str):
    """A text in Latin-1, other characters as question marks, in pieces that end
    between words."""
    data = text.encode("latin-1", "replace").lower()
    between = re.compile(b"[^" + LETTERS + b"]")
    at = 0
    while at < len(data):
        end = between.search(data, at + PIECE)
        end = end.start() if end else len(data)
        yield data[at:end]
        at = end


def _counted(least_letters: int, change):
    def count(batches):
        words = re.compile(b"[%s]{%d,}" % (LETTERS, least_letters)).findall
        total = Counter()

        def found():
            kept = {w.decode("latin-1"): n for w, n in total.items() if len(w) >= least_letters}
            total.clear()
            return pa.record_batch({"word": pa.array(kept.keys(), pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for piece in _pieces(text.as_py() or ""):
                    here = Counter(words(piece))
                    total.update(change(doc_id.as_py(), here) if change else here)
                    if len(total) > KEPT_WORDS:
                        yield found()
        yield found()

    return count


def word_counts(documents: DataFrame, least_letters: int = 6, least: int = 5, change: Callable[[int | None, dict[bytes, int]], dict[bytes, int]] | None = None) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(word, n)``: runs of the letters A-Z, a-z and
    those from U+00C0 to U+00FF, with A-Z in lower case, that have ``least_letters``
    or more and occur at least ``least`` times in the whole corpus.

    ``change`` may replace words before they are counted.  It gets a doc_id and the
    counts of words (in Latin-1) of that document, for a long text piece by piece.
    Null and empty texts have no words; repeated rows count each time.
    """
    counts = documents.select("doc_id", "text").mapInArrow(_counted(least_letters, change), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word its signatures, one per two parts left out, and its vector
    folded into 64 bits: the folded vectors of two words differ in no more bits
    than the whole ones."""
    sizes = np.array([len(w) for w in words], np.int64)
    row = np.repeat(np.arange(len(words)), sizes)
    letter = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    letter = letter[np.lexsort((letter, row))]
    first = np.flatnonzero(np.append(True, (np.diff(letter) != 0) | (np.diff(row) != 0))[: len(row)])
    occurrence = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    dimension = mix((letter << 32 | occurrence).astype(np.uint64))
    folded = np.zeros(len(words), np.uint64)
    np.bitwise_xor.at(folded, row, np.uint64(1) << (dimension & np.uint64(63)))
    parts = np.zeros((PARTS, len(words)), np.uint64)
    np.add.at(parts, ((letter + occurrence) % PARTS, row), dimension)
    parts = mix(parts + np.arange(1, PARTS + 1, dtype=np.uint64)[:, None])
    found = [mix(parts.sum(0) - parts[a] - parts[b] + np.uint64(i)) for i, (a, b) in enumerate(combinations(range(PARTS), 2))]
    return np.stack(found, 1).view(np.int64), folded.view(np.int64)


def _signed(batches):
    for batch in batches:
        found, folded = signatures(batch.column(0).to_pylist())
        ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
        yield pa.record_batch({"word": batch.column(0), "n": batch.column(1), "folded": pa.array(folded), "signatures": pa.ListArray.from_arrays(ends, pa.array(found.ravel()))})


def near_words(words: DataFrame) -> DataFrame:
    """``words(word, n)`` -> ``(a, n_a, b, n_b)``: every pair that differs by exactly
    one inserted, deleted or replaced character, once, with ``a`` before ``b``."""
    signed = words.select("word", "n").mapInArrow(_signed, "word string, n long, folded long, signatures array<long>")
    signed = signed.select("word", "n", "folded", F.explode("signatures").alias("signature"))
    a, b = (signed.select("signature", *(F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "folded"))) for side in "ab")
    # The planner sizes both sides by the stored words, before each gets its signatures,
    # and would send millions of rows through the driver; merging keeps them on executors.
    a = a.hint("merge")
    near = (F.col("a_word") < F.col("b_word")) & (F.bit_count(F.col("a_folded").bitwiseXOR(F.col("b_folded"))) <= 2)
    pairs = a.join(b.withColumnRenamed("signature", "met"), (F.col("signature") == F.col("met")) & near & (F.levenshtein("a_word", "b_word", 1) == 1))
    return pairs.select(F.col("a_word").alias("a"), F.col("a_n").alias("n_a"), F.col("b_word").alias("b"), F.col("b_n").alias("n_b")).distinct()


def spelling_variants(spark: SparkSession, words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words(word, n)`` -> ``(word, n, n_near, form, form_n, root)``, one row per word.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent of
    them (of equal ones the first in code-point order) if it occurs at least
    ``ratio`` times as often, which must be more than once; ``root`` is where
    following forms ends, the word itself if it has none.  Words must be distinct,
    as :func:`word_counts` gives them; without words there are no rows.
    """
    words = stage(spark, words.select("word", "n"), "words")
    pairs = near_words(words)
    ways = F.explode(F.array(*(F.struct(F.col(x).alias("word"), F.col(f"n_{y}").alias("other_n"), F.col(y).alias("other")) for x, y in ("ab", "ba"))))
    best = pairs.select(ways.alias("way")).select("way.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")
    )
    found = stage(spark, found, "word-forms")

    # Every round doubles the distance followed; forms become more frequent each
    # time, so chains are short and never closed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(spark, roots.hint("merge").join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.hint("merge").join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
