import time

import numpy as np
import pytest

from thermolake.llm.spectrum import Spectrum


def scatter(rows):
    away = rows - rows.mean(axis=0)
    return away.T @ away


def close(spectrum, rows):
    want = scatter(rows)
    size = max(np.abs(want).max(), 1e-300)
    built = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert np.abs(built - want).max() <= 1e-10 * size
    assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(rows.shape[1])).max() <= 1e-10
    assert np.all(np.diff(spectrum.values) >= -1e-9 * size)


@pytest.mark.parametrize("kind", ["usual", "few directions", "repeated rows", "equal variances", "one column", "far from zero"])
def test_rows_added_one_by_one(kind):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(300, 12)) * np.geomspace(1e-3, 50, 12)
    if kind == "few directions":
        rows = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 12))
    elif kind == "repeated rows":
        rows = np.repeat(rows[:5], 20, axis=0)
    elif kind == "equal variances":
        rows = np.concatenate([np.eye(12), -np.eye(12)] * 4)
    elif kind == "one column":
        rows = rows[:, :1]
    elif kind == "far from zero":
        rows = np.floor(rows) + 1000
    whole, halves = Spectrum.empty(rows.shape[1]), [Spectrum.empty(rows.shape[1]) for _ in range(2)]
    for k, row in enumerate(rows):
        whole.add_row(row)
        halves[k % 3 == 0].add_row(row)
    close(whole, rows)
    halves[0].add(halves[1])
    halves[0].add(Spectrum.empty(rows.shape[1]))
    assert halves[0].n == len(rows)
    assert np.allclose(halves[0].mean, rows.mean(axis=0))
    close(halves[0], rows)
