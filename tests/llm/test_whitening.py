import math

import numpy as np

from tillwatch.llm.whitening import bidiagonalise, fit_whitening, identity_error, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, value double, place long"


def vectors(n=200, size=12):
    """Random vectors made up for the test, as 32-bit floats."""
    random = np.random.default_rng(5)
    return (random.standard_normal((n, size)) * np.linspace(0.2, 1, size)).astype(np.float32)


def plain(rows, wanted):
    """The same whitening by a full singular value decomposition in memory."""
    x = np.floor(1024 * rows.astype(np.float64)) + 100_000
    centred = x - x.mean(axis=0)
    _, values, directions = np.linalg.svd(centred, full_matrices=False)
    spread = values**2 / (values**2).sum()
    return centred @ directions[:wanted].T / (values[:wanted] / np.sqrt(len(x))), spread[:wanted], x.astype(int)


def test_equals_a_full_decomposition(table, tmp_path):
    rows = vectors()
    odd = [None, [], [1.0, 2.0], [None, *rows[0][1:].tolist()], [math.nan, *rows[0][1:].tolist()], [math.inf] * 12]
    data = [(i, r.tolist(), 1.0, 2) for i, r in enumerate(rows)] + [(1000 + i, r, None, None) for i, r in enumerate(odd)]
    table(data, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(table([], SCHEMA).sparkSession, str(tmp_path)).collect()
    want, explained, x = plain(rows, 8)
    assert len(got) == 8 * len(rows)
    found = np.full((len(rows), 8), np.nan)
    n, sums = len(x), x.sum(axis=0)
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, sum(int(v) ** 2 for v in n * x[r["vec_id"]] - sums))
        assert math.isclose(r["explained"], explained[r["component"] - 1], rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((found * want).sum(axis=0))
    assert np.abs(found * signs - want).max() < 1e-8


def test_repeated_vectors_count_each_time(table):
    rows = np.repeat(vectors(40, 4), 3, axis=0)
    df = table([(i % 7, r.tolist(), None, None) for i, r in enumerate(rows)], SCHEMA)
    model = fit_whitening(df, wanted=3)
    found = whiten(df, model)
    assert model.rows == 120 and found.count() == 120
    assert np.allclose(model.explained, plain(rows, 3)[1])
    assert identity_error(found) < 1e-9


def test_fewer_dimensions_than_wanted(table):
    line = [(i, [float(i), 2.0 * i, 5.0], None, None) for i in range(10)]
    found = whiten(table(line, SCHEMA), fit_whitening(table(line, SCHEMA))).collect()
    assert {len(r["whitened"]) for r in found} == {1}
    same = [(i, [1.0, 2.0], None, None) for i in range(4)]
    found = whiten(table(same, SCHEMA), fit_whitening(table(same, SCHEMA))).collect()
    assert [(r["deviation"], r["whitened"]) for r in found] == [(0, [])] * 4


def test_table_without_usable_vectors(table):
    for rows in ([], [(1, None, None, None), (2, [None], None, None)]):
        df = table(rows, SCHEMA)
        found = whiten(df, fit_whitening(df))
        assert found.collect() == [] and identity_error(found) == 0.0


def test_bidiagonalisation_finds_the_largest_values_in_few_passes():
    random = np.random.default_rng(1)
    x = random.standard_normal((400, 300)) * 0.95 ** np.arange(300)
    passes = []
    values, vectors = bidiagonalise(lambda v: passes.append(1) or x.T @ (x @ v), 300, 8)
    _, want, directions = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(values, want[:8], rtol=1e-12)
    assert np.allclose(np.abs(directions[:8] @ vectors), np.eye(8), atol=1e-10)
    assert len(passes) < 20
