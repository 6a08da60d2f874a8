"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from meterlytics.llm.queries import whitened_embeddings
from meterlytics.llm.whitening import fit_whitening, leading_components, whiten

SCHEMA = "vec_id long, vector array<double>, carried string"


def exact(rows: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    return values[::-1][:components], directions[:, ::-1][:, :components]


def test_components_of_a_wide_table(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 90)) * np.linspace(3, 1, 90) @ np.linalg.qr(rng.normal(size=(90, 90)))[0] + 1e5
    table = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    used, found = fit_whitening(table, 4)
    values, directions = exact(rows, 4)
    assert found.variances == pytest.approx(values, rel=1e-9)
    assert np.abs((found.components * directions).sum(axis=0)) == pytest.approx(np.ones(4), abs=1e-12)
    assert found.total == pytest.approx(rows.var(axis=0).sum()) and found.identity_error < 1e-9
    out = whiten(used, found, ["vec_id", "carried"]).toPandas()
    got = np.vstack(out["whitened"])
    assert np.cov(got.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    order = [c["vec_id"] for c in out["carried"]]
    want = (rows[order] - rows.mean(axis=0)) @ directions / np.sqrt(values)
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-6)


def test_certified_on_close_eigenvalues():
    values = np.concatenate([[5, 5, 4.999], np.linspace(4.9, 1, 197)])
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(200, 200)))[0]
    matrix = turn * values @ turn.T
    found, directions = leading_components(lambda basis: matrix @ basis, 200, 4)
    assert found == pytest.approx(values[:4], rel=1e-12)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12


def test_rows_that_take_no_part(spark):
    rows = [(1, [1.0, 2.0], None), (2, [3.0, 2.0], None), (2, [3.0, 2.0], None), (3, None, None), (4, [1.0, None], None),
            (5, [float("nan"), 1.0], None), (6, [float("-inf"), 1.0], None), (7, [], None), (8, [1.0, 2.0, 3.0], None)]
    used, found = fit_whitening(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["vec_id"] for r in used.collect()) == [1, 2, 2] and found.count == 3
    # All variance lies along the first entry.
    assert found.components.shape == (2, 1) and found.variances == pytest.approx([8 / 9])


def test_tables_without_variance_or_rows(spark):
    alike = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    used, found = fit_whitening(alike)
    assert len(found.variances) == 0
    assert [len(r["whitened"]) for r in whiten(used, found, ["vec_id"]).collect()] == [0, 0]
    assert fit_whitening(spark.createDataFrame([], SCHEMA))[1] is None


def test_embeddings_of_a_table(spark, odd):
    import duckdb

    got = whitened_embeddings(spark, odd).toPandas()
    vectors = {i: np.floor(np.array(v, float) * 1024).astype(int) + 100_000 for i, v in duckdb.sql(
        f"SELECT vec_id, embedding FROM '{odd}/embeddings.parquet' WHERE embedding IS NOT NULL").fetchall()
        if np.isfinite(np.array(v, float)).all()}
    rows = np.array(list(vectors.values()))
    values, directions = exact(rows.astype(float), 8)
    assert len(got) == 8 * len(rows) and set(got["n"]) == {len(rows)} and got["identity_error"].max() < 1e-9
    sums = rows.sum(axis=0)
    deviations = {i: sum(int(d) ** 2 for d in len(rows) * v - sums) for i, v in vectors.items()}
    assert (got["deviation"] == got["vec_id"].map(deviations)).all()
    want = {i: np.abs((v - sums / len(rows)) @ directions / np.sqrt(values)) for i, v in vectors.items()}
    assert np.abs(got["whitened"].to_numpy()) == pytest.approx([want[i][c - 1] for i, c in zip(got["vec_id"], got["component"])], abs=1e-6)
    total = rows.var(axis=0).sum()
    assert got["explained"].to_numpy() == pytest.approx(values[got["component"] - 1] / total)
