"""Near vectors against brute force, with unusable and repeated rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgercast.llm import near_vectors
from ledgercast.llm.near_vectors import link_vectors


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 32))
    vectors[100:140] = vectors[0] + 0.03 * draw.standard_normal((40, 32))
    vectors[200] = vectors[201]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["id"]: r for r in link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[k]["n_links"] for k in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [got[k]["component_id"] for k in (0, 100, 139, 200, 201, 7)] == [0, 0, 0, 200, 200, 7]
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k for k in range(300, 305))


def test_a_list_is_compared_in_blocks_across_batches(monkeypatch):
    """Each pair comes once, from the first list that both rows are in, if it shares enough of them."""
    draw = np.random.default_rng(6)
    own = [np.unique(draw.integers(0, 12, 5)).astype(np.int32) for _ in range(90)]
    rows = pd.DataFrame([
        {"size": 8, "list": x, "value": np.float32(0.3 + k % 7 / 10), "id": k, "lists": lists.tobytes()} for k, lists in enumerate(own) for x in lists
    ]).sort_values(["list", "value"], ignore_index=True)
    rules = type("Rules", (), {"window": 0.35, "least_shared": 3})
    expected = sorted(
        (a, b) for b in range(90) for a in range(b)
        if len(set(own[a]) & set(own[b])) >= 3 and abs(a % 7 - b % 7) <= 3
    )
    for block, waiting, batch in ((4, 10, 17), (256, 50_000, 10_000)):
        monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
        monkeypatch.setattr(near_vectors, "PAIRS_AT_ONCE", waiting)
        batches = (rows.iloc[k:k + batch].reset_index(drop=True) for k in range(0, len(rows), batch))
        found = pd.concat(near_vectors._collisions({8: rules})(batches))
        assert sorted(zip(found["a"], found["b"])) == expected


def test_pairs_of_one_list_are_dealt_out_before_vectors_are_compared(spark):
    vectors = spark.createDataFrame([(k, [1.0, k / 100]) for k in range(9)], "id long, vector array<double>")
    links = near_vectors.near_vector_links(vectors)
    assert "RepartitionByExpression [a#" in links._jdf.queryExecution().optimizedPlan().toString()
    assert links.count() == 36
