"""Exact vector search against scores of all pairs."""

import numpy as np

from logpulse.llm import vector_search


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(1).normal(0, 0.2, (1500, 16)).astype("float32")
    vectors[::7] = vectors[3]  # many ties
    rows = [(i, [float(x) for x in v], "clash", 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, "", 0), (5001, [1.0, None], "", 0), (5002, [float("nan")] * 16, "", 0), (5003, [float("inf")] * 16, "", 0), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string, score int")
    found = vector_search.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    expected = set()
    for i in range(0, 1500, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:10]
        expected |= {(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], schema)
    assert [tuple(row) for row in vector_search.nearest(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 1024 * 1024)]
    none = spark.createDataFrame([], schema)
    assert vector_search.nearest(none, none).count() == 0


def test_blocks_are_neither_copied_nor_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 20)
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(200)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, frame.where("vec_id % 10 = 0"))
    assert found.count() == 200
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan and "explode" not in plan
