import numpy as np
import pytest

from tradewire.llm.queries import whitened_embeddings
from tradewire.llm.whitening import STEPS, fit_whitening, with_whitened

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def expected(vectors):
    usable = [v for v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    steps = np.floor(STEPS * np.array(usable, np.float32).astype(float)).astype(int)
    different = np.unique(steps, axis=0)
    centred = different - different.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(different))
    return steps, different, values[::-1], directions[:, ::-1]


def test_same_as_an_eigendecomposition(spark, scratch):
    r = np.random.default_rng(3)
    # Made-up vectors, some repeated, with very different spreads per direction.
    good = ((r.normal(size=(600, 9)) * 4.0 ** np.arange(0, -9, -1)) @ np.linalg.qr(r.normal(size=(9, 9)))[0] * 50 + 3).tolist()
    odd = [None, [None] * 9, [float("nan")] + [0.0] * 8, [float("inf")] * 9]
    vectors = good + good[:200] + odd
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    steps, different, values, directions = expected(vectors)
    rows = whitened_embeddings(spark, scratch).collect()
    assert len(rows) == 4 * len(steps) and {r.n for r in rows} == {len(different)}
    assert all(r.identity_error < 1e-9 for r in rows)
    sums = different.sum(0)
    got = np.zeros((len(steps), 4))
    for row in rows:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.deviation == ((len(different) * steps[row.vec_id] - sums) ** 2).sum()
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
    want = (steps - different.mean(0)) @ directions[:, :4] / np.sqrt(values[:4])
    assert np.allclose(got, want * np.sign((got * want).sum(0)), atol=1e-7)


def test_dependent_and_constant_dimensions(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(300, 2))
    vectors = np.column_stack([base, base.sum(1), np.ones(300), np.round(base[:, 0]) * 0]).tolist()
    fit = fit_whitening(spark, table(spark, vectors))
    _, _, values, _ = expected(vectors)
    assert len(fit.variances) >= 2 and fit.error < 1e-6
    assert np.allclose(fit.variances, values[: len(fit.variances)], rtol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[None, 1.0]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    rows = table(spark, vectors)
    found = with_whitened(rows, fit_whitening(spark, rows))
    assert found.columns == ["vec_id", "embedding", "deviation", "whitened"]
    assert all(not r.whitened for r in found.collect())


def test_other_lengths_are_left_out(spark):
    vectors = [[float(i), float(i % 3)] for i in range(20)] + [[1.0], [1.0, 2.0, 3.0]]
    rows = table(spark, vectors)
    found = {r.vec_id: r.whitened for r in with_whitened(rows, fit_whitening(spark, rows)).collect()}
    assert found[20] is None and found[21] is None and len(found[0]) == 2
