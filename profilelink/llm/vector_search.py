"""Exact search for the vectors with the highest inner product, by branch and bound over dimensions.

Components become whole numbers, so scores are exact and equal scores are real ties.
Vectors and queries are dealt to blocks of bounded size; each block of queries meets each
block of vectors in one task.  There the vectors lie dimension by dimension, in tiles.
Scores grow by a few dimensions at a time.  What the other dimensions can still add is at
most the product of both vectors' remaining lengths.  A vector that can't reach the
query's k-th best score any more is dropped, and the rest are moved together, so later
dimensions are read for ever fewer vectors.  The blocks' best are then ranked per query.

Vectors that are null, or hold null or non-finite components, take no part, nor do rows
without an id.  Rows of one id count as one vector; if they differ, the least one counts.
Vectors meet only those of their own length; empty ones score 0.  Scores beyond 64 bits
are cut to the nearest 64-bit number.  An empty table gives an empty result, and columns
other than the id and the vector are not looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelink.session import materialize

#: Vectors and queries that meet in one task.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 16_384, 16_384
TILE_ROWS, BLOCK_DIMS = 4096, 8
#: Whole numbers up to this are exact in double precision.
EXACT = 1 << 53


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores in order, equal ones by id."""
    if len(scores) > k:
        top = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top], scores[top]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Tile:
    """Some vectors dimension by dimension, with the length that remains from each block of dimensions on."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids = ids
        self.blocks = [np.ascontiguousarray(rows[:, i:i + BLOCK_DIMS].T) for i in range(0, rows.shape[1], BLOCK_DIMS)]
        self.rest = remaining_lengths(rows)

    def search(self, query: np.ndarray, rest: np.ndarray, own: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all vectors but ``own`` that reach the score ``least``."""
        left = np.flatnonzero(self.ids != own)
        scores = np.zeros(len(left))
        for b, block in enumerate(self.blocks):
            part = query[b * BLOCK_DIMS:(b + 1) * BLOCK_DIMS]
            scores += part @ (block if len(left) == block.shape[1] else block[:, left])
            able = scores + rest[b + 1] * self.rest[b + 1][left] >= least
            if not able.all():
                left, scores = left[able], scores[able]
        return self.ids[left], scores


def remaining_lengths(rows: np.ndarray) -> np.ndarray:
    """Per block of dimensions, each row's length from there on, rounded up; last the zeros after the end."""
    squares = [(rows[:, i:i + BLOCK_DIMS] ** 2).sum(axis=1) for i in range(0, rows.shape[1], BLOCK_DIMS)]
    sums = np.cumsum([np.zeros(len(rows)), *squares[::-1]], axis=0)[::-1]
    return np.sqrt(sums) * (1 + 1e-9)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the k best vectors of a block, as (ids, scores)."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest >= EXACT:  # beyond double precision: whole numbers of any size, without bounds
        whole = np.array([[int(x) for x in v] for v in vectors], object).reshape(vectors.shape)
        limits = np.iinfo(np.int64)
        found = []
        for own, query in zip(query_ids, queries):
            scores = np.array([min(max(s, limits.min + 1), limits.max) for s in whole @ np.array([int(x) for x in query], object)], np.int64)
            found.append(best_of(ids[ids != own], scores[ids != own], k))
        return found
    best = [(ids[:0], np.zeros(0))] * len(queries)
    rest = remaining_lengths(queries)
    for i in range(0, len(ids), TILE_ROWS):
        tile = Tile(ids[i:i + TILE_ROWS], vectors[i:i + TILE_ROWS])
        for q, (known, scores) in enumerate(best):
            least = scores[-1] if len(scores) == k else -np.inf
            more, more_scores = tile.search(queries[q], rest[:, q], query_ids[q], least)
            best[q] = best_of(np.concatenate([known, more]), np.concatenate([scores, more_scores]), k)
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` selects, the k other rows of highest inner product.

    Components count as floor(``scale`` * x).  Equal scores are ranked by id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = rows.filter(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    single = materialize(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    n = single.agg(F.count("*"), F.count_if("asks")).first()
    parts, query_parts = -(-n[0] // VECTORS_AT_ONCE) or 1, -(-n[1] // QUERIES_AT_ONCE) or 1

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return table.select("id", "vector", F.size("vector").alias("dims"), place.alias(own), every.alias(other))

    def matrix(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = side.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return side.column("id").to_numpy(), np.floor(values.astype(np.float64).reshape(side.num_rows, side.column("dims")[0].as_py()) * scale)

    def meet(asking: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not asking.num_rows or not block.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids, queries = matrix(asking)
        found = search_block(query_ids, queries, *matrix(block), k)
        columns = [np.repeat(query_ids, [len(ids) for ids, _ in found]), *(np.concatenate([f[i] for f in found]).astype(np.int64) for i in (0, 1))]
        return pa.table([pa.array(c) for c in columns], names)

    keys = ["dims", "query_part", "part"]
    asking = dealt(single.filter("asks"), "query_part", query_parts, "part", parts)
    blocks = dealt(single, "part", parts, "query_part", query_parts)
    found = asking.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 other embeddings of highest inner product for every hundredth one."""
    found = top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")
