"""Clusters from links: components per entity, star lists, neighbour sets, k-means.

Linking works on representatives of identical token sets (see
``simjoin.collapse_identical``): copies are at distance 0, so they always
share a component; components are computed on representatives and joined back
to members once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.operators.graph import connected_components


def rep_components(rep_links: DataFrame, reps: DataFrame) -> DataFrame:
    """(rep, cluster_id) for every representative; cluster_id = least rep of its component.

    A representative is the least entity of its copies, so the least
    representative of a component is also its least entity.
    """
    edges = rep_links.select(F.col("rep1").alias("src"), F.col("rep2").alias("dst"))
    comp = connected_components(edges, reps.select(F.col("rep").alias("id")), "id", "cluster_id")
    return comp.withColumnRenamed("id", "rep")


def entity_clusters(rep_links: DataFrame, reps: DataFrame, members: DataFrame) -> DataFrame:
    """(entity, cluster_id) for every member of every representative."""
    return members.join(rep_components(rep_links, reps), "rep").select("entity", "cluster_id")


def entity_components(links: DataFrame, entities: DataFrame, a: str = "entity1", b: str = "entity2") -> DataFrame:
    """(entity, cluster_id) from explicit entity links; entities without links are alone."""
    edges = links.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    comp = connected_components(edges, entities.select(F.col("entity").alias("id")), "id", "cluster_id")
    return comp.withColumnRenamed("id", "entity")


def cluster_members(assignment: DataFrame, entity_col: str = "entity") -> DataFrame:
    """(cluster_id, members sorted array, size) per cluster."""
    return assignment.groupBy("cluster_id").agg(F.array_sort(F.collect_set(entity_col)).alias("members")).select(
        "cluster_id", "members", F.size("members").alias("size")
    )


def cluster_counts(assignment: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """One row: n_entities and n_clusters of an assignment with one row per entity."""
    return assignment.agg(F.count(F.lit(1)).alias("n_entities"), F.countDistinct(cluster_col).alias("n_clusters"))


def cluster_stats(assignment: DataFrame, n_links: DataFrame, entity_col: str = "entity") -> DataFrame:
    """One row of counts: n_entities, n_links, n_clusters, n_singletons, max_size, n_multi.

    ``n_links`` is the one-row table of ``simjoin.count_self_pairs``.
    """
    sizes = assignment.groupBy("cluster_id").agg(F.countDistinct(entity_col).alias("size"))
    rows = sizes.select("size", F.lit(0).cast("bigint").alias("n_links")).unionByName(
        n_links.select(F.lit(None).cast("bigint").alias("size"), "n_links")
    )
    return rows.agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_entities"),
        F.sum("n_links").cast("bigint").alias("n_links"),
        F.count("size").cast("bigint").alias("n_clusters"),
        F.count_if(F.col("size") == 1).cast("bigint").alias("n_singletons"),
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("max_size"),
        F.count_if(F.col("size") >= 2).cast("bigint").alias("n_multi"),
    )


def both_directions(links: DataFrame, a: str = "entity1", b: str = "entity2") -> DataFrame:
    """(entity, other) for each link in both directions."""
    return links.select(F.col(a).alias("entity"), F.col(b).alias("other")).unionByName(
        links.select(F.col(b).alias("entity"), F.col(a).alias("other"))
    )


def neighbour_sets(links: DataFrame, a: str = "entity1", b: str = "entity2") -> DataFrame:
    """(entity, neighbours incl. itself sorted, size) for every entity in at least one link."""
    both = both_directions(links, a, b)
    selves = both.select("entity", F.col("entity").alias("other")).distinct()
    return (
        both.unionByName(selves)
        .groupBy("entity")
        .agg(F.array_sort(F.collect_set("other")).alias("neighbours"))
        .select("entity", "neighbours", F.size("neighbours").alias("size"))
    )


def star_clusters(rep_links: DataFrame, reps: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct star lists: each entity with all its direct matches, as sorted member arrays.

    Copies of one token set have the same list, so lists are built once per
    representative: its own copies plus the copies of every linked representative.
    """
    nb = (
        rep_links.select(F.col("rep1").alias("rep"), F.col("rep2").alias("nb"))
        .unionByName(rep_links.select(F.col("rep2").alias("rep"), F.col("rep1").alias("nb")))
        .unionByName(reps.select("rep", F.col("rep").alias("nb")))
    )
    lists = nb.join(members.select(F.col("rep").alias("nb"), "entity"), "nb").groupBy("rep").agg(
        F.array_sort(F.collect_set("entity")).alias("members")
    )
    return lists.select("members").distinct().select("members", F.size("members").alias("size"))


def self_match_degree(rep_links: DataFrame, reps: DataFrame, members: DataFrame) -> DataFrame:
    """(entity, n_matches) of every entity with a match: its own copies and those of linked sets, counted, not listed."""
    both = both_directions(rep_links, "rep1", "rep2")
    linked = both.join(reps.select(F.col("rep").alias("other"), "copies"), "other").select(F.col("entity").alias("rep"), "copies")
    n = linked.unionByName(reps.select("rep", (F.col("copies") - 1).alias("copies"))).groupBy("rep").agg(F.sum("copies").alias("n_matches"))
    return members.join(n.filter("n_matches > 0"), "rep").select("entity", "n_matches")


def cross_match_degree(rep_links: DataFrame, members: DataFrame, other_reps: DataFrame, own: str = "rep1",
                       other: str = "rep2") -> DataFrame:
    """(entity, n_matches) of the entities on side ``own`` of a two-table join that have a match."""
    sizes = other_reps.select(F.col("rep").alias(other), "copies")
    n = rep_links.join(sizes, other).groupBy(F.col(own).alias("rep")).agg(F.sum("copies").alias("n_matches"))
    return members.join(n, "rep").select("entity", "n_matches")


def kmeans(features: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, features_col: str = "features"):
    """Fit MLlib k-means; returns (model, assignment (entity, cluster))."""
    from pyspark.ml.clustering import KMeans

    km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features_col, predictionCol="cluster")
    model = km.fit(features)
    assigned = model.transform(features).select("entity", F.col("cluster").cast("int").alias("cluster"))
    return model, assigned


def save_kmeans(model, path: str) -> None:
    """Save a fitted k-means model to a new folder."""
    model.write().save(path)


def load_kmeans(path: str):
    from pyspark.ml.clustering import KMeansModel

    return KMeansModel.load(path)
