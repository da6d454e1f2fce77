"""Exact search against scoring every pair."""

import random

import pytest

from skyledger.llm import exact_search
from skyledger.llm.exact_search import top_matches

VECTORS = "id bigint, vector array<bigint>, score int"


def every_pair(rows, k):
    kept = {}
    for i, vector in rows:
        if i is not None and vector is not None and None not in vector:
            kept[i] = min(kept.get(i, vector), vector)
    out = []
    for q in sorted(i for i in kept if i % 3 == 0):
        scored = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("largest", [3, 2**20, 2**40])
def test_same_as_every_pair(spark, monkeypatch, largest):
    made = random.Random(largest)
    rows = [(i, [made.choice([0, 0, made.randint(-largest, largest)]) for _ in range(made.choice([0, 5, 6]))]) for i in range(90)]
    rows += [(3, [1]), (3, [1]), (None, [1, 2]), (200, None), (201, [1, None]), (6, rows[6][1])]
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 25)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 12)
    vectors = spark.createDataFrame([(*r, 0) for r in rows], VECTORS)
    found = top_matches(vectors, "id % 3 = 0", 4).collect()
    limit = 2**63
    wanted = [(q, n, i, s) for q, n, i, s in every_pair(rows, 4) if -limit <= s < limit]
    assert sorted(tuple(r) for r in found if abs(r.score) < limit - 1) == [w for w in wanted if abs(w[3]) < limit - 1]


def test_few_or_no_vectors(spark):
    assert top_matches(spark.createDataFrame([], VECTORS), "id % 3 = 0").collect() == []
    assert top_matches(spark.createDataFrame([(3, [1], 0)], VECTORS), "id % 3 = 0").collect() == []
    two = spark.createDataFrame([(3, [2], 0), (4, [-5], 0)], VECTORS)
    assert [tuple(r) for r in top_matches(two, "id % 3 = 0").collect()] == [(3, 1, 4, -10)]
