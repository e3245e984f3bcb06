"""Exact search against a plain one, on small random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profilelink.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows: dict[int, list[float]], k: int) -> set[tuple[int, int, int, int]]:
    whole = {i: [math.floor(1024 * x) for x in np.array(v, np.float32).tolist()] for i, v in rows.items()}
    out = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows, k=10):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return [tuple(r) for r in vector_search.top_products(table, F.col("vec_id") % 100 == 0, k).collect()]


@pytest.mark.parametrize("at_once", [16_384, 90])
def test_search_equals_a_plain_one(spark, monkeypatch, at_once):
    monkeypatch.setattr(vector_search, "VECTORS_AT_ONCE", at_once)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", max(2, at_once // 30))
    draw = np.random.default_rng(5)
    rows = {i: (draw.standard_normal(20) * draw.random()).tolist() for i in range(-200, 400)}
    rows |= {i: rows[0] for i in range(1000, 1060)}  # ties, decided by id
    got = found(spark, rows.items())
    assert len(got) == len(set(got)) and set(got) == plain_search(rows, 10)


def test_tiles_drop_only_vectors_that_cannot_win():
    draw = np.random.default_rng(1)
    rows = np.floor(draw.standard_normal((500, 24)) * np.linspace(900, 1, 24))
    tile = vector_search.Tile(np.arange(500), rows)
    query = rows[7]
    least = np.sort(rows @ query)[-5]
    ids, scores = tile.search(query, vector_search.remaining_lengths(rows)[:, 7], 7, least)
    assert {*ids} == {i for i in np.flatnonzero(rows @ query >= least) if i != 7}
    assert np.array_equal(scores, rows[ids] @ query)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (None, [1.0, 1.0]), (5, [2.0, 2.0]),
            (5, [1.0, 1.0]), (6, [1.0]), (7, [0.0, 0.0]), (100, []), (101, []), (200, [3e30, 1.0, 0.0]), (201, [3e30, 1.0, 0.0]), (202, [1.0, 1.0, 1.0])]
    assert set(found(spark, rows)) == {(0, 1, 5, 3 << 20), (0, 2, 7, 0), (100, 1, 101, 0), (200, 1, 201, 2**63 - 1), (200, 2, 202, 2**63 - 1)}
    assert found(spark, []) == []


def test_fewer_vectors_than_asked_for(spark):
    assert found(spark, [(0, [1.0]), (1, [1.0])], k=5) == [(0, 1, 1, 1 << 20)]
    assert found(spark, [(0, [1.0])]) == []


def test_job_reads_the_embeddings_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(100, [0.5], "x"), (3, [-0.5], "x")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = vector_search.nearest_embeddings(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert [tuple(r) for r in out.collect()] == [(100, 1, 3, -512 * 512)]
