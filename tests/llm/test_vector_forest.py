"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from heatpanel.llm import vector_forest


def expected(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    return linked


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")


@pytest.fixture(scope="module")
def made_up():
    """Random vectors, pairs barely above the limit, copies, and a cloud that a ball covers only in part."""
    random = np.random.default_rng(3)
    base = random.normal(size=(1500, 32))
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    aside = random.normal(size=(400, 32))
    aside -= (aside * unit[:400]).sum(1, keepdims=True) * unit[:400]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    pairs = 0.955 * unit[:400] + np.sqrt(1 - 0.955 ** 2) * aside
    cloud = unit[600] + 0.035 * random.normal(size=(300, 32))
    return np.vstack([base, pairs, np.repeat(base[700:701], 60, 0), cloud])


def test_recall_and_no_false_link(spark, made_up):
    linked = expected(made_up, 0.95)
    got = {r["vec_id"]: r for r in vector_forest.near_duplicate_vectors(table(spark, made_up.tolist()), leaf_rows=64).collect()}
    n = np.array([got[i]["n_links"] for i in range(len(made_up))])
    assert (n <= linked.sum(1)).all()
    assert n[:400].sum() >= 0.9 * linked[:400].sum()  # pairs that only a tree brings together
    assert n.sum() >= 0.9 * linked.sum()
    assert all(got[i]["component_id"] == 700 for i in range(1900, 1960))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_large_cells_are_compared_in_blocks(spark, made_up, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK", 100)
    got = vector_forest.near_duplicate_vectors(table(spark, made_up.tolist()), leaf_rows=5000, trees=2).collect()
    n = dict((r["vec_id"], r["n_links"]) for r in got)
    assert [n[i] for i in range(len(made_up))] == expected(made_up, 0.95).sum(1).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 0.0], None, [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [], [2.0, 0.0], [3.0], [1e300, 1e-300], [0.0, 1.0]]
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_forest.near_duplicate_vectors(table(spark, rows)).collect()}
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 10))
    assert got[0] == (3, 0, True) and all(got[i] == (3, 0, False) for i in (7, 8, 9))


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 2), (None, [1.0, 0.1], 3), (None, [0.0, 1.0], 4)],
                                 "vec_id bigint, embedding array<float>, component_id int")
    got = sorted((tuple(r) for r in vector_forest.near_duplicate_vectors(rows).collect()), key=str)
    assert got == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, False), (None, 2, 5, False)]
    assert vector_forest.near_duplicate_vectors(rows.limit(0)).count() == 0
    assert vector_forest.near_duplicate_vectors(table(spark, [None, [0.0]])).count() == 2
