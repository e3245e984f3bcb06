"""Links between embeddings of equal label whose cosine reaches a threshold, found exactly.

For unit vectors a least cosine c is a squared distance of at most 2 - 2c.  All vectors
are turned by one random rotation, which spreads differences evenly, and cut into
blocks of eight dimensions.  A linked pair must be within the block's share of the
squared distance in at least one block.  There a range join finds it: a grid over the
first dimensions of the block brings near vectors together, and the distance in the
block is checked.  The union of all blocks' candidates is then verified by cosine in
double precision, so no pair is missed and none is wrong.

Equal vectors are compared once and counted as often as they occur.  Vectors that are
null, empty, zero, or hold null or non-finite components link with nothing, nor do
those without a label.  Vectors of different length do not link.  Repeated rows count
once.  An empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.llm.linking import bounded_groups
from profilelink.operators.graph import connected_components
from profilelink.session import materialize

BLOCK_DIMS, GRID_DIMS = 8, 3
#: Allowance for rounding, far below any difference that matters; candidates are verified exactly.
SLACK = 1e-6


def unit_rows(vectors: list, dims: int) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = np.array(vectors, np.float64).reshape(-1, dims)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def rotation(dims: int) -> np.ndarray:
    """The same random rotation for every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def grid_cells(part: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, at home): each row's own cell, and the later neighbour cells that reach within ``radius``.

    Of two rows within the radius, the one in the earlier cell visits the other's cell.
    """
    width = 2 * radius
    scaled = part[:, :GRID_DIMS] / width
    own = np.floor(scaled).astype(np.int64)
    rows, cells, home = [np.arange(len(part))], [own], [np.ones(len(part), bool)]
    for step in product((-1, 0, 1), repeat=own.shape[1]):
        if step <= (0,) * own.shape[1]:
            continue
        step = np.array(step)
        gap = np.where(step > 0, own + 1 - scaled, np.where(step < 0, scaled - own, 0)) * width
        near = np.flatnonzero((gap * gap).sum(axis=1) <= radius * radius)
        rows.append(near)
        cells.append(own[near] + step)
        home.append(np.zeros(len(near), bool))
    places = np.concatenate(cells) + (1 << 19)
    code = np.zeros(len(places), np.int64)
    for axis in range(places.shape[1]):
        code = code << 20 | places[:, axis]
    return np.concatenate(rows), code, np.concatenate(home)


def near_pairs(ids: np.ndarray, home: np.ndarray, part: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within a squared distance, of two rows at home in the cell or one at home and one visiting."""
    order = np.argsort(~home, kind="stable")
    ids, part, n = ids[order], part[order], int(home.sum())
    norms = (part * part).sum(axis=1)
    for i in range(0, n, 1024):
        own = part[i:i + 1024][:n - i]
        d = norms[i:i + len(own), None] + norms[None, i:] - 2 * own @ part[i:].T
        a, b = np.nonzero(d <= limit)
        later = b > a
        yield ids[i + a[later]], ids[i + b[later]]


def candidates(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """(a, b), a < b: pairs of (id, label, vector) rows that are near in at least one block."""
    budget = 2 - 2 * least_cosine

    def share(out_dims: int, dims: int) -> float:
        return budget * out_dims / dims + SLACK

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lists = (batch.column(i).to_pylist() for i in range(3))
            sizes = np.array([len(v) for v in lists])
            for dims in np.unique(sizes):
                here = np.flatnonzero(sizes == dims)
                turned = unit_rows([lists[i] for i in here], dims) @ rotation(int(dims))
                for start in range(0, dims, BLOCK_DIMS):
                    part = turned[:, start:start + BLOCK_DIMS]
                    row, cell, home = grid_cells(part, share(part.shape[1], dims) ** 0.5)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([labels[i] for i in here[row]], batch.schema.field(1).type), pa.array(np.full(len(row), dims * 4096 + start)),
                         pa.array(cell), pa.array([ids[i] for i in here[row]], pa.int64()), pa.array(home),
                         pa.array([p.tobytes() for p in part.astype("<f4")[row]], pa.binary())],
                        ["label", "block", "cell", "id", "home", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            block = rows.column("block")[0].as_py()
            part = np.frombuffer(b"".join(rows.column("part").to_pylist()), "<f4").reshape(rows.num_rows, -1).astype(np.float64)
            found = near_pairs(rows.column("id").to_numpy(), rows.column("home").to_numpy(), part, share(part.shape[1], block // 4096))
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for i, j in zip(cuts, cuts[1:]):
                if held and held[-1].column("group")[0] != batch.column("group")[i]:
                    yield from pairs(pa.Table.from_batches(held))
                    held = []
                if j > i:
                    held.append(batch.slice(i, j - i))
        if held:
            yield from pairs(pa.Table.from_batches(held))

    label = vectors.schema["label"].dataType.simpleString()
    keys = ["label", "block", "cell"]
    copies = materialize(vectors.mapInArrow(spread, f"label {label}, block long, cell long, id long, home boolean, part binary"), "cells")
    groups = bounded_groups(copies, keys, "id").repartition(*keys, "meeting").sortWithinPartitions(*keys, "meeting")
    numbered = groups.select(F.xxhash64(*keys, "meeting").alias("group"), "block", "id", "home", "part")
    return numbered.mapInArrow(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, vectors: DataFrame, least_cosine: float) -> DataFrame:
    """The pairs whose cosine reaches the threshold in double precision."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(i).to_pylist() for i in (2, 3))
            good = []
            for u, v in zip(x, y):
                u, v = np.array(u, np.float64), np.array(v, np.float64)
                u, v = u / np.abs(u).max(), v / np.abs(v).max()
                good.append(len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= least_cosine)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    sides = [vectors.select(F.col("id").alias(k), F.col("vector").alias(f"vector_{k}")) for k in ("a", "b")]
    full = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "vector_a", "vector_b")
    return full.mapInArrow(check, "a long, b long")


def embedding_groups(embeddings: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) of every row: links to other vectors, the least id reachable, and whether it is the row's own."""
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter("id is not null and label is not null").filter(finite & F.exists("vector", lambda x: x != 0))
    distinct = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count_distinct("id").alias("n")), "distinct-vectors")
    vectors = distinct.select(F.col("first").alias("id"), "label", "vector")
    links = materialize(verified(candidates(vectors, least_cosine), vectors, least_cosine), "links")
    size = distinct.select("first", "n")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(size.withColumnRenamed("first", "b"), "b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    group = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")), vertex_col="first", label_col="root")
    known = (distinct.join(others, "first", "left").join(group, "first", "left")
             .select("label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "first").alias("component_id")))
    found = usable.distinct().join(known, ["label", "vector"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = rows.select("id").join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                      (F.col("id") == F.col("component_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, within labels, from cosine 0.98."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
