"""Severity of toxic language by ordinal regression.

Grades are ordered: 0 is clean, higher is worse.  One weight per text feature is
shared by all grades; a threshold per step decides how much is needed for each:
``P(grade <= j) = sigmoid(threshold[j] - weights . features)``.  The severity is
the expected grade.

Features are the words and word beginnings of a text, hashed and counted per
thousand words, so a text's length alone never moves its severity.  Only features
that far more toxic than clean texts have get a weight, so long texts gather no noise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.llm.staging import by_value, lowest_hashes, release_memory
from tradewire.llm.words import NOT_ALPHANUMERIC, slices, words_of, words_per_text

by_value(__name__)

BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
KEPT_FEATURES = 4096
TOXIC = 0.3  # expected grade from which a text counts as toxic
MODEL_ROWS = 40_000


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every different feature of every text: 64-bit hashes of
    whole words and of their first bytes, in lower case for A-Z."""
    words, hasher = words_of(texts, NOT_ALPHANUMERIC, hasher_too=True)
    rows, found = [words.row], [words.hash]
    for n, (long, hashes) in zip(BEGINNINGS, hasher.beginnings(words.start, words.end, BEGINNINGS)):
        rows.append(words.row[long])
        found.append(hashes ^ np.uint64(n))
    return np.concatenate(rows), np.concatenate(found)


def _distinct(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different features of each text and how often it has them."""
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[: len(rows)]
    first = np.flatnonzero(new)
    return rows[first], found[first], np.diff(np.append(first, len(rows)))


def _labelled_features(batches):
    for batch in batches:
        at = 0
        for _, part in slices(batch.column("text")):
            rows, found, _ = _distinct(*text_features(part))
            toxic = batch.column("grade").slice(at, len(part)).to_numpy()[rows] > 0
            features, where = np.unique(found, return_inverse=True)
            n_toxic = np.bincount(where, toxic, minlength=len(features)).astype(np.int64)
            yield pa.record_batch({"feature": pa.array(features.view(np.int64)), "toxic": pa.array(n_toxic), "clean": pa.array(np.bincount(where, minlength=len(features)) - n_toxic)})
            at += len(part)


def _find_kept(known: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``known`` (sorted) of each text's features, how often it has
    them, how many it has, and its words."""
    rows, found = text_features(texts)
    # Most features are unknown; their first 16 bits already tell for nearly all of them.
    possible = np.zeros(1 << 16, bool)
    possible[known >> np.uint64(48)] = True
    maybe = np.flatnonzero(possible[found >> np.uint64(48)])
    rows, found = rows[maybe], found[maybe]
    place = np.searchsorted(known, found)
    hit = known[np.minimum(place, len(known) - 1)] == found if len(known) else np.zeros(len(found), bool)
    rows, place, times = _distinct(rows[hit], place[hit].astype(np.uint64))
    return place.astype(np.int64), times, np.bincount(rows, minlength=len(texts)), words_per_text(texts)


def _examples(kept):
    def examples(batches):
        for batch in batches:
            at = 0
            for _, part in slices(batch.column("text")):
                has, times, per_text, words = _find_kept(kept.value, part)
                ends = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
                has, times = (pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (has, times))
                yield pa.record_batch({"grade": batch.column("grade").slice(at, len(part)), "words": pa.array(words), "has": has, "times": times})
                at += len(part)

    return examples


def sparse_rows(has: np.ndarray, times: np.ndarray, per_text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of texts: how often each has a feature per thousand
    words, on a logarithmic scale."""
    rows = np.repeat(np.arange(len(words)), per_text)
    return rows, has.astype(np.int64), np.log1p(1000 * times / np.maximum(words, 1)[rows])


class OrdinalModel:
    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def severity(self, rows: np.ndarray, has: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """The expected grade: the sum over the steps of ``P(grade > j)``."""
        total = np.bincount(rows, self.weights[has] * values, minlength=n)
        return (1 / (1 + np.exp(self.thresholds[None] - total[:, None]))).sum(1)


def train_ordinal_model(rows: np.ndarray, has: np.ndarray, values: np.ndarray, grades: np.ndarray, features: int, rounds: int = 600, rate: float = 0.5, decay: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood by gradient steps scaled per parameter.  ``rows``,
    ``has`` and ``values`` list the features of each text; grades run from 0 up."""
    steps = max(1, int(grades.max(initial=0)))
    weights, first, gaps = np.zeros(features), 1.0, np.zeros(steps - 1)
    past = np.full(features + steps, 1e-8)
    for _ in range(rounds):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        total = np.bincount(rows, weights[has] * values, minlength=len(grades))
        below = np.concatenate([np.zeros((len(grades), 1)), 1 / (1 + np.exp(total[:, None] - thresholds)), np.ones((len(grades), 1))], 1)
        at = np.arange(len(grades))
        low, high = below[at, grades], below[at, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        # log P(grade) by the text's total and by each threshold.
        by_total = slope_low - slope_high
        by_threshold = np.bincount(grades, slope_high, minlength=steps + 1)[:steps] - np.bincount(grades, slope_low, minlength=steps + 1)[1:]
        down = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(has, by_total[rows] * values, minlength=features), [down[0]], down[1:] * np.exp(gaps)]) / max(1, len(grades))
        gradient[:features] -= decay * weights
        past += gradient**2
        step = rate * gradient / np.sqrt(past)
        weights += step[:features]
        first += step[features]
        gaps += step[features + 1 :]
    return OrdinalModel(weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]))


def graded(words: np.ndarray, hits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Three grades from labels that only say toxic or not: of the toxic texts,
    those that telling words fill more than in the median one are grade 2."""
    share = hits / np.maximum(words, 1)
    middle = np.median(share[toxic > 0]) if (toxic > 0).any() else 0
    return np.where(toxic > 0, 1 + (share > middle), 0)


def _with_severity(kept, parts):
    def severity(batches):
        model = OrdinalModel(*parts.value)
        for batch in batches:
            at = 0
            for _, part in slices(batch.column("text")):
                found = sparse_rows(*_find_kept(kept.value, part))
                yield batch.slice(at, len(part)).append_column("severity", pa.array(model.severity(*found, len(part))))
                at += len(part)
        release_memory()

    return severity


def with_severity(spark: SparkSession, documents: DataFrame, labels: DataFrame, rows: int = MODEL_ROWS) -> DataFrame:
    """``documents(doc_id, text, ...)`` with a column ``severity``, which replaces any
    of that name: the expected grade, from 0 to 2.  ``TOXIC`` and above is toxic.

    Learned from ``labels(doc_id, toxic)`` of at most ``rows`` documents, chosen by
    a hash of their id.  Null labels and ids are left out; null and empty texts are
    clean, and without toxic examples every text is.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("grade"))
    known = lowest_hashes(known, "doc_id", rows, "grade")
    examples = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "grade")
    counts = examples.mapInArrow(_labelled_features, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Often enough in toxic texts, and rare in clean ones even against noise.
    telling = counts.where("toxic >= 3 and toxic > 2 * clean").orderBy(F.desc(F.col("toxic") - 2 * F.col("clean")), "feature").limit(KEPT_FEATURES)
    features = np.sort(np.array([r["feature"] for r in telling.select("feature").collect()], np.int64).view(np.uint64))
    kept = spark.sparkContext.broadcast(features)

    sample = examples.mapInArrow(_examples(kept), "grade long, words long, has array<int>, times array<int>").toPandas()
    hits = sample["has"].map(len).to_numpy(np.int64)
    words = sample["words"].to_numpy(np.int64)
    grades = graded(words, hits, sample["grade"].to_numpy(np.int64))
    has, times = (np.concatenate([np.empty(0, np.int64), *sample[c]]).astype(np.int64) for c in ("has", "times"))
    model = train_ordinal_model(*sparse_rows(has, times, hits, words), grades, len(features))
    parts = spark.sparkContext.broadcast((model.weights, model.thresholds))
    docs = documents.drop("severity")
    return docs.mapInArrow(_with_severity(kept, parts), T.StructType([*docs.schema, T.StructField("severity", T.DoubleType())]))
