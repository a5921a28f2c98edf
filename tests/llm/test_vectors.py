"""Vector operators against full scans, on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import code_search, vector_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors(count: int = 300, dimension: int = 24) -> list[tuple]:
    """Random vectors, a third of them near copies of a few, and odd rows."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(count, dimension))
    x[::3] = x[:4][rng.integers(0, 4, len(x[::3]))] + rng.normal(scale=0.08, size=(len(x[::3]), dimension))
    rows = [(i, [float(np.float32(c)) for c in v], int(i % 2)) for i, v in enumerate(x)]
    return [*rows, (1000, None, 0), (1001, [0.0] * dimension, 0), (1002, [float("nan")] * dimension, 1),
            (1003, [None] * dimension, 1), (1004, [1.0], 1), (1005, rows[0][1], None), (1006, rows[0][1], 0)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA).cache()


def valid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [r for r in vectors() if r[0] < 1000 or r[0] > 1004]
    return (np.array([r[0] for r in rows]), np.array([r[1] for r in rows]),
            np.array([-1 if r[2] is None else r[2] for r in rows]))


@pytest.mark.parametrize("shard", [60, 8192])
def test_groups_match_a_full_scan(table, shard):
    ids, x, labels = valid()
    x = x / np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(near, group, 10**9).min(axis=1))
    expected = {i: (n, g) for i, n, g in zip(ids.tolist(), near.sum(axis=1).tolist(), group.tolist())}
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             vector_dedup.near_duplicates(table, shard=shard).collect()}
    assert found == {i: expected.get(i, (0, i)) for i, *_ in vectors()}


@pytest.mark.parametrize("shard", [30, 8192])
def test_links_between_two_tight_groups_are_found(spark, shard):
    rng = np.random.default_rng(5)
    centres = np.zeros((2, 24))
    centres[:, 0] = 1, 0.95
    centres[1, 1] = (1 - 0.95**2) ** 0.5
    x = np.repeat(centres, 40, axis=0) + rng.normal(scale=1e-4, size=(80, 24))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    found = vector_dedup.near_duplicates(rows, shard=shard).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(79, 0)} and len(found) == 80


def test_search_finds_nearly_all_neighbours(table):
    ids, x, _ = valid()
    found: dict = {}
    for r in code_search.nearest(table, F.col("vec_id") % 20 == 0, k=10, block=100).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    hits = 0
    for q in ids[ids % 20 == 0]:
        scores = x @ x[ids == q][0]
        scores[ids == q] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        own = [found[q][rank] for rank in range(1, 11)]
        assert all(s == pytest.approx(scores[ids == i][0]) for i, s in own)
        assert own == sorted(own, key=lambda p: (-p[1], p[0]))
        hits += len({i for i, _ in own} & set(ids[best].tolist()))
    assert hits >= 0.9 * 10 * (ids % 20 == 0).sum()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_duplicates(none).count() == 0
    assert code_search.nearest(none, F.col("vec_id") % 20 == 0).count() == 0
