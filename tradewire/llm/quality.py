"""Text quality by an additive model with pairwise interactions.

Every text becomes a few plain measurements, each cut into bins.  The score adds
one learned number per measurement, looked up by its bin, and one per pair of
bins for the pairs that help most.  The tables are learned by boosting: shallow
trees on one measurement (or one pair) at a time, in turns, each correcting what
is left.  So every part of a score can be read off a table.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradewire.llm.staging import by_value, lowest_hashes, stage
from tradewire.llm.words import slices, text_bytes, words_of

by_value(__name__)

FEATURES = [
    "bytes", "words", "word_length", "upper", "digits", "marks", "marks_in_words", "repeated_words", "distinct_words", "distinct_pairs",
    "lines", "one_letter_words", "shouted_words", "longest_repeat",
]
BINS, PAIR_BINS, PAIRS = 32, 8, 6
MODEL_ROWS = 40_000


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text.  An empty text is all zeros."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    n = len(texts)
    sizes = np.diff(offsets)
    kinds = np.zeros((5, 256), bool)
    kinds[0, 65:91] = True  # upper case
    kinds[1, 48:58] = True  # digits
    kinds[2, list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True  # rare in prose
    kinds[3, 10] = True
    kinds[4, 97:123] = True
    totals = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in kinds]
    share = lambda total: (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(sizes, 1)
    count = np.bincount(words.row, minlength=n)
    per_word = np.maximum(count, 1)
    by_text = lambda x: np.bincount(words.row, x, minlength=n) / per_word
    in_word = lambda total: total[words.end] - total[words.start]
    length = words.end - words.start

    def distinct(hashes, row):
        order = np.lexsort((hashes, row))
        h, r = hashes[order], row[order]
        new = np.append(True, (h[1:] != h[:-1]) | (r[1:] != r[:-1]))[: len(h)]
        return np.bincount(r[new], minlength=n) / np.maximum(np.bincount(row, minlength=n), 1)

    same_row = words.row[1:] == words.row[:-1]
    again = np.append(False, same_row & (words.hash[1:] == words.hash[:-1]))[: len(words.row)]
    pairs = (words.hash[1:] * np.uint64(3) + words.hash[:-1])[same_row]
    # How long the current word has been repeating, and the longest such run.
    at = np.arange(len(again))
    run = at - np.maximum.accumulate(np.where(again, 0, at)) if len(at) else at
    longest = np.zeros(n)
    np.maximum.at(longest, words.row, run)
    columns = [
        np.log1p(sizes), np.log1p(count), by_text(length), share(totals[0]), share(totals[1]), share(totals[2]),
        by_text(in_word(totals[2]) > 0), by_text(again), distinct(words.hash, words.row), distinct(pairs, words.row[1:][same_row]),
        share(totals[3]), by_text(length == 1), by_text((in_word(totals[0]) > 1) & (in_word(totals[4]) == 0)), np.log1p(longest),
    ]
    return np.stack(columns, 1)


class AdditiveModel:
    """``edges`` cuts each measurement into bins; ``single[f]`` and ``paired[i]``
    are the tables of the measurements and of the pairs in ``pairs``."""

    def __init__(self, start, edges, single, pairs, paired):
        self.start, self.edges, self.single, self.pairs, self.paired = start, edges, single, pairs, paired

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.start)
        for f, table in enumerate(self.single):
            total += table[bins[:, f]]
        for (f, g), table in zip(self.pairs, self.paired):
            total += table[bins[:, f] * PAIR_BINS // BINS, bins[:, g] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _gain(g, h):
    return g * g / (h + 5)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best two cuts of a row of bins, as a value per bin."""
    values, parts = np.zeros(len(g)), [(0, len(g))]
    for _ in range(2):
        best = (1e-9, None, None)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            gains = _gain(left_g, left_h) + _gain(g[a:b].sum() - left_g, h[a:b].sum() - left_h) - _gain(g[a:b].sum(), h[a:b].sum())
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), (a, b), a + 1 + int(gains.argmax()))
        if best[1]:
            parts.remove(best[1])
            parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in parts:
        values[a:b] = g[a:b].sum() / (h[a:b].sum() + 5)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a grid along one axis, then of each side along the other."""
    best_gain, best = 0.0, np.zeros_like(g)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            values, gain = np.zeros_like(a), -_gain(a.sum(), b.sum())
            for side in (slice(0, cut), slice(cut, len(a))):
                sg, sh = a[side].sum(0), b[side].sum(0)
                lg, lh = np.cumsum(sg)[:-1], np.cumsum(sh)[:-1]
                gains = _gain(lg, lh) + _gain(sg.sum() - lg, sh.sum() - lh)
                at = int(gains.argmax())
                gain += gains[at]
                values[side, : at + 1] = lg[at] / (lh[at] + 5)
                values[side, at + 1 :] = (sg.sum() - lg[at]) / (sh.sum() - lh[at] + 5)
            if gain > best_gain:
                best_gain, best = gain, values.T if turned else values
    return best, best_gain


def train_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2) -> AdditiveModel:
    """Fit on rows of measurements and labels 0 or 1.  Without rows of both labels
    every text scores the share of label 1, or one half."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(x[:, f], np.arange(1, BINS) / BINS)) if len(x) else np.empty(0) for f in range(len(FEATURES))]
    model = AdditiveModel(np.log(share / (1 - share)), edges, [np.zeros(BINS) for _ in FEATURES], [], [])
    if not 0 < y.sum() < len(y):
        return model
    bins = model.bins(x)
    total = np.full(len(x), model.start)

    def left():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.single):
            g, h = (np.bincount(bins[:, f], v, minlength=BINS) for v in left())
            step = rate * _tree(g, h)
            table += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    grid = lambda f, g, v: np.bincount(coarse[:, f] * PAIR_BINS + coarse[:, g], v, minlength=PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    gains = {(f, g): _pair_tree(*(grid(f, g, v) for v in left()))[1] for f, g in combinations(range(len(FEATURES)), 2)}
    model.pairs = sorted(gains, key=lambda p: -gains[p])[:PAIRS]
    model.paired = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for (f, g), table in zip(model.pairs, model.paired):
            step = rate * _pair_tree(*(grid(f, g, v) for v in left()))[0]
            table += step
            total += step[coarse[:, f], coarse[:, g]]
    return model


def _measured(batches):
    for batch in batches:
        at = 0
        for _, part in slices(batch.column("text")):
            values = measure(part)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id").slice(at, len(part)), "features": pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))}
            )
            at += len(part)


def _scored(parts):
    def scored(batches):
        model = AdditiveModel(*parts.value)
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(x))})

    return scored


def quality_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame, rows: int = MODEL_ROWS) -> DataFrame:
    """``documents(doc_id, text)`` -> ``(doc_id, score)``: how likely ``labels(doc_id,
    quality)`` would call the text good, from 0 to 1.

    At most ``rows`` labelled documents are learned from, chosen by a hash of
    their id.  Null labels and ids are left out; a null text counts as empty.
    """
    measured = stage(spark, documents.select("doc_id", "text").mapInArrow(_measured, "doc_id long, features array<double>"), "quality-features")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = lowest_hashes(measured.join(known, "doc_id"), "doc_id", rows, "quality", "features").toPandas()
    x = np.stack(sample["features"]) if len(sample) else np.empty((0, len(FEATURES)))
    model = train_additive_model(x, sample["quality"].to_numpy(float))
    parts = spark.sparkContext.broadcast((model.start, model.edges, model.single, model.pairs, model.paired))
    return measured.mapInArrow(_scored(parts), "doc_id long, score double")
