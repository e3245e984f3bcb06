"""Link graphs: connected components and dense vertex numbering.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014), written as DataFrame joins and aggregates: every round computes a
per-vertex minimum with a ``groupBy`` and joins it back to the edges, so no row
ever holds a neighbour list and a hub vertex costs one partial aggregate.
Rounds stop when the edge set no longer changes (count and hash checksum).
Each round's edges are written as Parquet to the shared checkpoint folder,
which cuts the lineage and lets a lost executor's work be re-read rather than
recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.functions.ranking import global_row_number
from profilelink.session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self loops dropped, each once."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # m(u) = least of u and all its neighbours; every larger neighbour v of u is linked to m(u).
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.join(m.withColumnRenamed("u", "lo"), "lo").select(F.col("hi"), F.col("m").alias("lo"))
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # m(u) = least of u and its smaller neighbours; u and every smaller neighbour are linked to m(u).
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(m, "hi")
    moved = j.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter(F.col("hi") != F.col("lo"))
    root = m.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.unionByName(root).distinct()


def _fingerprint(e: DataFrame) -> tuple[int, int, int]:
    h = F.xxhash64("hi", "lo")
    r = e.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(1 << 20))).alias("s"),
    ).first()
    return int(r["n"]), int(r["x"] or 0), int(r["s"] or 0)


def component_edges(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Star edges (vertex, root) of every non-root vertex after convergence."""
    e = materialize(_canonical(edges), "cc-round")
    prev = _fingerprint(e)
    for _ in range(max_rounds):
        e = materialize(_small_star(_large_star(e)), "cc-round")
        cur = _fingerprint(e)
        if cur == prev:
            break
        prev = cur
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.select(F.col("hi").alias("vertex"), F.col("lo").alias("root"))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         vertex_col: str = "id", label_col: str = "component") -> DataFrame:
    """(id, component) for every vertex: component = least vertex of its component.

    ``edges`` has columns src, dst (direction ignored).  Vertices without edges
    (given in ``vertices``) are their own component.
    """
    stars = component_edges(edges)
    linked = stars.select(F.col("vertex").alias(vertex_col), F.col("root").alias(label_col))
    roots = stars.select(F.col("root").alias(vertex_col)).distinct().select(vertex_col, F.col(vertex_col).alias(label_col))
    out = linked.unionByName(roots)
    if vertices is not None:
        lonely = vertices.select(vertex_col).distinct().join(out.select(vertex_col), vertex_col, "left_anti")
        out = out.unionByName(lonely.select(vertex_col, F.col(vertex_col).alias(label_col)))
    return out


def graph_index(links: DataFrame, a: str = "entity1", b: str = "entity2") -> tuple[DataFrame, DataFrame]:
    """Dense vertex ids 0..n-1 for the entities of ``links`` and the links as id pairs.

    Returns (vertices (entity, vid), edges (a, b, src, dst)).  Numbering is
    distributed: per-partition positions plus partition offsets.
    """
    ents = links.select(F.col(a).alias("entity")).unionByName(links.select(F.col(b).alias("entity"))).distinct()
    vertices = global_row_number(ents, "vid", [F.col("entity")], start=0)
    v1 = vertices.select(F.col("entity").alias(a), F.col("vid").alias("src"))
    v2 = vertices.select(F.col("entity").alias(b), F.col("vid").alias("dst"))
    edges = links.select(a, b).join(v1, a).join(v2, b).select(a, b, "src", "dst")
    return vertices, edges
