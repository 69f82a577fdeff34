"""Whitened embeddings against the eigenvectors that numpy finds with all rows in memory."""

import numpy as np
import pytest

from cohortscope.llm import whitening
from tests.conftest import data_dir


def check(rows: np.ndarray, found: dict, model, n_components: int = 8) -> None:
    centred = rows - rows.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(n_components, (variances > 1e-9 * variances[0]).sum())
    want = centred @ directions[:, :kept] / np.sqrt(variances[:kept])
    own = np.array(found)
    assert own.shape == want.shape
    own *= np.sign((own * want).sum(0))  # the sign of a component is arbitrary
    np.testing.assert_allclose(own, want, atol=1e-7)
    np.testing.assert_allclose(model.explained, variances[:kept] / variances.sum(), rtol=1e-7)
    assert model.identity_error < 1e-7


@pytest.mark.parametrize("shift", [0, 1e6])
def test_embeddings(spark, shift):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").selectExpr(
        "vec_id", f"transform(embedding, x -> x * 1024 + {shift}D) AS embedding").repartition(5)
    model = whitening.fit(table)
    found = dict(whitening.whiten(table, model).collect())
    rows = dict(table.collect())
    check(np.array(list(rows.values())), [found[i] for i in rows], model)


def test_few_directions_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    flat = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 4)) * [1, 1, 1, 0] + 5
    rows = [(i, x.tolist(), "x") for i, x in enumerate(flat)]
    odd = [(90, None, "x"), (91, [], None), (92, [1.0, None, 1.0, 1.0], "x"), (93, [1.0], "x"),
           (94, [1.0, float("nan"), 1.0, 1.0], "x"), (95, [1.0, float("-inf"), 1.0, 1.0], "x")]
    table = spark.createDataFrame(rows + rows[:1] + odd,
                                  "vec_id bigint, embedding array<double>, whitened string")
    model = whitening.fit(table)
    found = sorted(whitening.whiten(table, model).collect())
    assert [r.vec_id for r in found] == [0, *range(50)]  # the repeated row, too
    check(np.vstack([flat[:1], flat]), [r.whitened for r in found], model)
    assert len(whitening.fit(table, n_components=1).components) == 1
    for few in (table.limit(0), table.where("vec_id = 1"), table.where("vec_id = 0")):
        model = whitening.fit(few)
        assert model.count == few.count() and len(model.components) == 0
        assert [r.whitened for r in whitening.whiten(few, model).collect()] == [[]] * few.count()


def test_sums_of_whole_numbers_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = rng.integers(99_000, 101_000, (1000, 3))
    table = spark.createDataFrame([(x.tolist(),) for x in rows], "embedding array<bigint>")
    assert whitening.fit(table.repartition(7)).sums.tolist() == rows.sum(0).tolist()
