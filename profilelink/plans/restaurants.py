"""Deduplication of one dirty source (``restaurants``): row profiles, links, clusters, reports.

Entity = the row id; profile = the non-id values of the row, scrubbed.  Links
are exact Jaccard links of stop-word-filtered token sets; the clustering
variants cap the vocabulary at 70% of the distinct tokens first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.functions.ranking import global_row_number
from profilelink.functions.text import tokenize
from profilelink.operators import clusters, evaluate, features, simjoin
from profilelink.operators.consolidate import voted_records
from profilelink.operators.graph import graph_index as _graph_index
from profilelink.operators.profiles import row_profiles
from profilelink.plans.common import Linked, link_entities, materialize, table
from profilelink.plans.runs import RunFolder
from profilelink.sinks import writers

SOURCE = "restaurants"
THRESHOLD = 0.40
SHARE = 0.70
DEFAULT_WORDS = ("kitchen", "grill", "bistro")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, attributes): one profile per distinct row."""
    return row_profiles(table(spark, data_dir, SOURCE), "values")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, token, tf); several distinct rows of one id add up to one token multiset."""
    return features.token_counts(profiles(spark, data_dir).withColumnRenamed("attributes", "value"))


def sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, tokens): distinct tokens, no vocabulary cap."""
    return materialize(features.token_sets(counts(spark, data_dir)))


def linked(spark: SparkSession, data_dir: str, share: float | None = SHARE, method: str = "exact") -> Linked:
    return link_entities(counts(spark, data_dir), THRESHOLD, share, method)


# ---------------------------------------------------------------- rows ----

def row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(spark, data_dir)


def contains_any(spark: SparkSession, data_dir: str, words: tuple[str, ...] = DEFAULT_WORDS) -> DataFrame:
    """(entity, matched): entities whose tokens include any of ``words`` (case-insensitive)."""
    wanted = F.array(*[F.lit(w.lower()) for w in words])
    prof = profiles(spark, data_dir)
    hit = F.array_sort(F.array_distinct(F.filter(tokenize("attributes"), lambda t: F.array_contains(wanted, t))))
    return prof.select("entity", hit.alias("matched")).filter(F.size("matched") > 0)


# --------------------------------------------------------------- joins ----

def exact_self_join(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return simjoin.exact_self_join(sets(spark, data_dir), threshold)


def minhash_self_join(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return simjoin.minhash_self_join(sets(spark, data_dir), threshold, num_tables=3, seed=1)


def _raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join output as a raw similarity join returns it: both directions and self pairs."""
    found = sets(spark, data_dir)
    pairs = materialize(simjoin.exact_self_join(found, THRESHOLD))
    selves = found.select(F.col("entity").alias("a"), F.col("entity").alias("b"), F.lit(0.0).alias("distance"))
    fwd = pairs.select(F.col("entity1").alias("a"), F.col("entity2").alias("b"), "distance")
    back = pairs.select(F.col("entity2").alias("a"), F.col("entity1").alias("b"), "distance")
    return fwd.unionByName(back).unionByName(selves)


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return simjoin.canonical_pairs(_raw_pairs(spark, data_dir), by="bytes")


def canonical_pairs_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return simjoin.canonical_pairs(_raw_pairs(spark, data_dir), by="length")


def minhash_recall_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: exact and MinHash link counts, links in common, recall and false links."""
    found = sets(spark, data_dir)
    exact = simjoin.exact_self_join(found, THRESHOLD).select("entity1", "entity2", F.lit(1).alias("e"), F.lit(0).alias("m"))
    approx = simjoin.minhash_self_join(found, THRESHOLD, num_tables=3, seed=1).select("entity1", "entity2", F.lit(0).alias("e"), F.lit(1).alias("m"))
    both = exact.unionByName(approx).groupBy("entity1", "entity2").agg(F.max("e").alias("e"), F.max("m").alias("m"))
    c = both.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("n_exact"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("n_approx"),
        F.coalesce(F.sum(F.col("e") * F.col("m")), F.lit(0)).cast("bigint").alias("n_common"),
        F.coalesce(F.sum(F.col("m") * (1 - F.col("e"))), F.lit(0)).cast("bigint").alias("n_false"),
    )
    recall = F.when(F.col("n_exact") > 0, F.col("n_common") / F.col("n_exact")).cast("double")
    return c.select("n_exact", "n_approx", "n_common", recall.alias("recall"), "n_false")


# ------------------------------------------------------------ clusters ----

def restaurant_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(id, cluster_id) for every distinct id with a non-empty capped token set.

    The run's folder keeps this ``assignment`` and a ``report`` with the numbers of entities and clusters.
    """
    run = RunFolder(spark, "restaurant-dedup", out_dir)
    assigned = run.step("assignment", lambda: connected_components(spark, data_dir).withColumnRenamed("entity", "id"))
    run.step("report", lambda: clusters.cluster_counts(assigned))
    return assigned


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked(spark, data_dir).assignment()


def restaurant_clean_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(id, ids, n_records, name, addr, city, phone, type): one record per place, voted for by its entries.

    The run's folder keeps this table as ``records``.
    """
    run = RunFolder(spark, "restaurant-clean-list", out_dir)
    groups = connected_components(spark, data_dir).withColumnRenamed("entity", "id")
    return run.step("records", lambda: voted_records(table(spark, data_dir, SOURCE), groups))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.cluster_members(connected_components(spark, data_dir))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = linked(spark, data_dir)
    return clusters.cluster_stats(lk.assignment(), simjoin.count_self_pairs(lk.rep_links, lk.reps))


def star_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = linked(spark, data_dir)
    return clusters.star_clusters(lk.rep_links, lk.reps, lk.members)


def neighbour_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.neighbour_sets(linked(spark, data_dir).entity_pairs())


def graph_index(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges = _graph_index(linked(spark, data_dir).entity_pairs())
    return edges


def row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, entity, cluster_id): labels 1..n in entity order, numbered without a global window."""
    assign = connected_components(spark, data_dir)
    return global_row_number(assign, "label", [F.col("entity").asc()]).select(
        F.col("label").cast("bigint").alias("label"), "entity", "cluster_id"
    )


def write_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exact links to a folder and read them back."""
    pairs = linked(spark, data_dir).entity_pairs()
    path = writers.write_pairs(pairs, out_dir)
    return writers.read_pairs(spark, path)


def write_prefixed_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the source with nulls as 'null', ids prefixed and fields joined by two tabs; read back."""
    path = writers.write_prefixed_table(table(spark, data_dir, SOURCE), SOURCE, out_dir)
    return spark.read.text(path).withColumnRenamed("value", "line")


def kmeans_features(lk: Linked) -> tuple[DataFrame, int]:
    size = lk.vocab.count()
    return features.mllib_vectors(lk.count_vectors(), size), size


def kmeans_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, cluster): two k-means groups over count vectors, seed 1."""
    lk = linked(spark, data_dir)
    feats, _ = kmeans_features(lk)
    _, assigned = clusters.kmeans(materialize(feats), k=2, seed=1, max_iter=20)
    return assigned


def link_graph_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the link clusters and of a two-cluster k-means over the same vectors."""
    lk = linked(spark, data_dir)
    vec = materialize(lk.count_vectors())
    comp = evaluate.silhouette_sparse(vec, lk.assignment())
    feats, _ = kmeans_features(lk)
    _, km = clusters.kmeans(materialize(feats), k=2, seed=1, max_iter=20)
    km_s = evaluate.silhouette_sparse(vec, km.select("entity", F.col("cluster").cast("string").alias("cluster_id")))
    key = F.lit(1).alias("_k")
    return comp.select(key, "*").join(km_s.select(key, F.col("silhouette").alias("kmeans_silhouette")), "_k").select(
        "n_entities", "n_clusters", "silhouette", "kmeans_silhouette"
    )


def sample_split(spark: SparkSession, data_dir: str, test_share: float = 0.20, seed: int = 11) -> DataFrame:
    """(id, part): distinct ids split into 'train' and 'test' by a seeded hash draw."""
    ids = table(spark, data_dir, SOURCE).select(F.col("id").cast("string").alias("id")).distinct()
    u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return ids.select("id", F.when(u < F.lit(test_share), "test").otherwise("train").alias("part"))
