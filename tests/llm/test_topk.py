import math

import pytest

from remitlake.llm import topk

VECTORS = [(i, [math.sin(i * 7 + j) * 0.5 for j in range(6)]) for i in range(300)]
ODD = [(400, None), (401, [None, 1.0]), (402, [float("nan")]), (403, [float("inf")]), (404, []), (405, [0.0] * 6),
       (406, VECTORS[3][1]), (407, VECTORS[3][1]), (408, [-0.001, 900.0, 0.5])]


def expected(rows, asks, k):
    cells = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = {}
    for q in filter(asks, cells):
        scores = sorted((-sum(a * b for a, b in zip(cells[q], v)), i) for i, v in cells.items() if i != q)
        found |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_equals_brute_force(spark, k):
    rows = VECTORS + ODD
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = topk.top_k(vectors.where("id % 20 = 0"), vectors, k, block_rows=50).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected(rows, lambda i: i % 20 == 0, k)


def test_empty_tables(spark):
    none = topk.quantised(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    some = topk.quantised(spark.createDataFrame(VECTORS[:5], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert topk.top_k(none, some).count() == topk.top_k(some, none).count() == 0


def test_repeated_rows(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [0.5])]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = topk.top_k(vectors.where("id = 1"), vectors).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 2, 2048), (2, 2, 2048)]
