import numpy as np
import pytest

from thermolake.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, x string, n string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", "n", 2) for i, v in vectors], SCHEMA)


def plain(vectors, components):
    """Eigenvalues and, for every row, its whitened vector, from one matrix in memory."""
    x = np.array([[int(np.floor(64 * c)) for c in v] for _, v in vectors])
    fit = np.unique(x, axis=0).astype(float)
    away = fit - fit.mean(axis=0)
    values, turn = np.linalg.eigh(away.T @ away / len(fit))
    values, turn = values[::-1][:components], turn[:, ::-1][:, :components]
    total = np.unique(x, axis=0).sum(axis=0)
    deviation = ((len(fit) * x - total) ** 2).sum(axis=1)
    return len(fit), values, np.trace(away.T @ away / len(fit)), (x - fit.mean(axis=0)) @ turn / np.sqrt(values), deviation


@pytest.mark.parametrize("task_rows", [8192, 17])
def test_equals_one_matrix_in_memory(spark, task_rows):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(400, 9)) @ (rng.normal(size=(9, 9)) * np.geomspace(0.1, 3, 9))
    rows[200:330] = rows[5]  # a third of all rows are copies
    vectors = [(k, r.tolist()) for k, r in enumerate(rows)]
    got = whitened_vectors(table(spark, vectors), 6, task_rows=task_rows).toPandas()
    n, values, trace, want, deviation = plain(vectors, 6)
    assert len(got) == 400 * 6
    assert set(got.n) == {n} == {270}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-10
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        sign = np.sign(part.whitened.to_numpy() @ want[:, component - 1])
        assert np.abs(sign * part.whitened.to_numpy() - want[:, component - 1]).max() < 1e-8
        assert np.allclose(part.explained, values[component - 1] / trace, rtol=1e-9)
        assert part.deviation.tolist() == deviation.tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (7, [0.5, 0.5]), (None, [-1.0, 0.25])]
    odd = [(1, None), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [-inf, 1.0]), (5, [1.0]), (6, []), (8, [1e300, 1.0])]
    got = whitened_vectors(table(spark, good + odd + good[:1])).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.component) for r in got) == [(-1, 1), (-1, 2), (0, 1), (0, 1), (0, 2), (0, 2), (7, 1), (7, 2)]
    assert {r.n for r in got} == {3}


def test_without_variance_there_are_no_components(spark):
    assert whitened_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).count() == 0
    flat = whitened_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.25, 1.0]), (3, [3.5, 1.0])])).collect()
    assert {r.component for r in flat} == {1}
    assert whitened_vectors(table(spark, [(1, [0.5])]).limit(0)).count() == 0
