"""Linking two bibliographic sources (``pubs_left``, ``pubs_right``) and scoring against truth.

Each source is deduplicated by row, profiled from its non-id values and
tokenized; linkage restricts tokens to one joint vocabulary built over both
sources together (65% of the distinct tokens) and keeps cross-source pairs
with Jaccard distance below 0.447.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.operators import clusters, evaluate, features, simjoin
from profilelink.operators.cosine import cosine_join
from profilelink.operators.consolidate import merged_records, single_records
from profilelink.operators.graph import connected_components
from profilelink.operators.matching import one_to_one
from profilelink.operators.profiles import row_profiles, union_profiles as _union_profiles
from profilelink.plans.common import materialize, table
from profilelink.plans import restaurants
from profilelink.plans.crm import schema_clustering_run
from profilelink.plans.runs import RunFolder
from profilelink.sources.tables import read_table, union_all

LEFT, RIGHT, TRUTH = "pubs_left", "pubs_right", "pub_truth"
THRESHOLD = 0.447
JOINT_SHARE = 0.65
SWEEP = (0.20, 0.30, 0.40, 0.447, 0.50, 0.60)


def _counts(prof: DataFrame) -> DataFrame:
    return features.token_counts(prof.withColumnRenamed("attributes", "value"))


def left_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_profiles(table(spark, data_dir, LEFT), "values")


def right_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_profiles(table(spark, data_dir, RIGHT), "values")


def row_names_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_profiles(table(spark, data_dir, RIGHT), "names_values")


def row_id_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_profiles(table(spark, data_dir, LEFT), "id_values")


def row_spo(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_profiles(table(spark, data_dir, LEFT), "id_names_values")


def _joint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    both = left_profiles(spark, data_dir).unionByName(right_profiles(spark, data_dir)).distinct()
    return _counts(both)


def joint_vocabulary(spark: SparkSession, data_dir: str, share: float = JOINT_SHARE) -> DataFrame:
    vocab = features.capped_vocabulary(materialize(_joint_counts(spark, data_dir)), share)
    return vocab.select("token", "term_freq", "rank")


def _sets(spark: SparkSession, data_dir: str, capped: bool) -> tuple[DataFrame, DataFrame]:
    lc = _counts(left_profiles(spark, data_dir))
    rc = _counts(right_profiles(spark, data_dir))
    if capped:
        vocab = materialize(features.capped_vocabulary(materialize(_joint_counts(spark, data_dir)), JOINT_SHARE))
        lc = features.restrict_to_vocabulary(lc, vocab)
        rc = features.restrict_to_vocabulary(rc, vocab)
    return materialize(features.token_sets(lc)), materialize(features.token_sets(rc))


def exact_two_table_join(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    left, right = _sets(spark, data_dir, capped=False)
    return simjoin.exact_cross_join(left, right, threshold)


def pub_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(left_id, right_id, distance, title, authors, venue, year): every paper of both sources once.

    A paper is matched to at most one of the other source, the nearest pairs first.  The
    run's folder keeps the ``matches`` and this ``catalogue``.
    """
    run = RunFolder(spark, "paper-catalogue", out_dir)
    matches = run.step("matches", lambda: one_to_one(exact_two_table_join(spark, data_dir)))
    sides = [single_records(table(spark, data_dir, name)) for name in (LEFT, RIGHT)]
    return run.step("catalogue", lambda: merged_records(*sides, matches))


def weighted_linkage_run(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> RunFolder:
    """Links papers by the cosine of their TF-IDF weights, so that rare words count more.

    The run's folder keeps the ``pairs`` and their ``report`` of precision, recall and F1.
    """
    run = RunFolder(spark, "weighted-paper-linkage", out_dir)

    def pairs() -> DataFrame:
        sides = [_counts(prof).select(F.struct(F.lit(n).alias("side"), "entity").alias("entity"), "token", "tf")
                 for n, prof in enumerate((left_profiles(spark, data_dir), right_profiles(spark, data_dir)))]
        n_papers = sum(table(spark, data_dir, name).select("id").distinct().count() for name in (LEFT, RIGHT))
        weights = materialize(features.tfidf(materialize(union_all(sides)), n_papers))
        left, right = (weights.filter(F.col("entity.side") == n).select("entity.entity", "token", "weight") for n in (0, 1))
        return cosine_join(left, right, 1 - threshold)

    found = run.step("pairs", pairs)
    run.step("report", lambda: evaluate.pair_scores(found, truth(spark, data_dir)))
    return run


def pub_weighted_linkage(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """(left_id, right_id, similarity): the written pairs of a weighted linkage run."""
    return weighted_linkage_run(spark, data_dir, threshold, out_dir).read("pairs")


def minhash_two_table_join(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    left, right = _sets(spark, data_dir, capped=False)
    return simjoin.minhash_cross_join(left, right, threshold, num_tables=3, seed=1)


def nearest_exact(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    left, right = _sets(spark, data_dir, capped=False)
    return simjoin.nearest_exact(left, right, k)


def nearest_minhash(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    left, right = _sets(spark, data_dir, capped=False)
    return simjoin.nearest_minhash(left, right, k)


def linked_papers(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """(left_id, right_id, distance): exact pairs over the joint 0.65 vocabulary."""
    left, right = _sets(spark, data_dir, capped=True)
    return simjoin.exact_cross_join(left, right, threshold)


def linkage_run(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> RunFolder:
    """Links the papers; the run's folder keeps the ``pairs`` and their ``report`` of precision, recall and F1."""
    run = RunFolder(spark, "paper-linkage", out_dir)
    pairs = run.step("pairs", lambda: linked_papers(spark, data_dir, threshold))
    run.step("report", lambda: evaluate.pair_scores(pairs, truth(spark, data_dir)))
    return run


def pub_linkage(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """(left_id, right_id, distance): the written pairs of a linkage run."""
    return linkage_run(spark, data_dir, threshold, out_dir).read("pairs")


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct truth pairs with both ids present."""
    t = table(spark, data_dir, TRUTH)
    return t.filter(F.col("left_id").isNotNull() & F.col("right_id").isNotNull()).select("left_id", "right_id").distinct()


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.truth_pairs(table(spark, data_dir, TRUTH))


def pair_scores(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return linkage_run(spark, data_dir, threshold).read("report")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = SWEEP) -> DataFrame:
    """Precision and recall per threshold, from one join at the widest threshold.

    Each pair falls into the bucket of the first threshold it is below; running
    sums over the (few) buckets give the counts at every threshold.
    """
    from pyspark.sql import Window

    ths = sorted(float(x) for x in thresholds)
    pairs = linked_papers(spark, data_dir, max(ths))
    t = truth(spark, data_dir).withColumn("in_t", F.lit(1))
    n_truth = t.count()
    scored = pairs.join(t, ["left_id", "right_id"], "left").fillna(0, subset=["in_t"])
    bucket = sum((F.col("distance") >= F.lit(x)).cast("int") for x in ths)
    per_bucket = scored.groupBy(bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("in_t").alias("tp_b")
    )
    grid = spark.createDataFrame([(i, x) for i, x in enumerate(ths)], "b int, threshold double")
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    run = grid.join(per_bucket, "b", "left").fillna(0, subset=["n", "tp_b"]).select(
        "threshold",
        F.sum("n").over(w).cast("bigint").alias("n_pred"),
        F.sum("tp_b").over(w).cast("bigint").alias("tp"),
    )
    out = evaluate.with_ratios(run.withColumn("n_truth", F.lit(n_truth).cast("bigint")))
    return out.select("threshold", "n_pred", "tp", "precision", "recall", "f1")


def linkage_errors(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs in exactly one of predicted and truth, with their exact distance where defined."""
    left, right = _sets(spark, data_dir, capped=True)
    pred = materialize(simjoin.exact_cross_join(left, right, threshold))
    t = truth(spark, data_dir)
    missed = t.join(pred, ["left_id", "right_id"], "left_anti").withColumn("kind", F.lit("missed"))
    extra = pred.join(t, ["left_id", "right_id"], "left_anti").select("left_id", "right_id", F.lit("extra").alias("kind"))
    lt = left.select(F.col("entity").alias("left_id"), F.col("tokens").alias("lt"))
    rt = right.select(F.col("entity").alias("right_id"), F.col("tokens").alias("rt"))
    out = missed.unionByName(extra).join(lt, "left_id", "left").join(rt, "right_id", "left")
    dist = F.when(F.col("lt").isNotNull() & F.col("rt").isNotNull(), simjoin.jaccard_distance(F.col("lt"), F.col("rt")))
    return out.select("left_id", "right_id", "kind", dist.alias("distance"))


def pub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, source, cluster_id, n_left, n_right) over exact cross-source links."""
    left, right = _sets(spark, data_dir, capped=False)
    pairs = simjoin.exact_cross_join(left, right, THRESHOLD)
    edges = pairs.select(F.concat(F.lit("L:"), "left_id").alias("src"), F.concat(F.lit("R:"), "right_id").alias("dst"))
    ents = left.select(F.concat(F.lit("L:"), "entity").alias("id"), F.lit(LEFT).alias("source")).unionByName(
        right.select(F.concat(F.lit("R:"), "entity").alias("id"), F.lit(RIGHT).alias("source"))
    )
    comp = materialize(connected_components(edges, ents, "id", "cluster_id"))
    comp = comp.join(ents, "id")
    sizes = comp.groupBy("cluster_id").agg(
        F.sum(F.when(F.col("source") == LEFT, 1).otherwise(0)).cast("bigint").alias("n_left"),
        F.sum(F.when(F.col("source") == RIGHT, 1).otherwise(0)).cast("bigint").alias("n_right"),
    )
    return comp.join(sizes, "cluster_id").select(F.col("id").alias("entity"), "source", "cluster_id", "n_left", "n_right")


def union_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row profiles of the restaurant and both paper sources with source-prefixed ids."""
    parts = [(name, row_profiles(table(spark, data_dir, name), "values")) for name in (restaurants.SOURCE, LEFT, RIGHT)]
    return _union_profiles(parts)


def source_schema_clustering(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """(entity, source_table, cluster_id): the CSV sources with header in ``csv_dir``, clustered by their column names."""
    sources = [(n, read_table(spark, f"{csv_dir.rstrip('/')}/{n}")) for n in (restaurants.SOURCE, LEFT, RIGHT)]
    return schema_clustering_run(spark, sources, out_dir).read("assignment")


def match_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, source, n_matches) over restaurant self links and paper cross links."""
    reps, members = (materialize(x) for x in simjoin.collapse_identical(restaurants.sets(spark, data_dir)))
    links = simjoin.rep_self_links(reps, restaurants.THRESHOLD)
    (lr, lm), (rr, rm) = (simjoin.collapse_identical(sets) for sets in _sets(spark, data_dir, capped=False))
    lr, rr = materialize(lr), materialize(rr)
    cross = materialize(simjoin.rep_cross_links(lr, rr, THRESHOLD))
    parts = {
        restaurants.SOURCE: clusters.self_match_degree(materialize(links), reps, members),
        LEFT: clusters.cross_match_degree(cross, lm, rr, "rep1", "rep2"),
        RIGHT: clusters.cross_match_degree(cross, rm, lr, "rep2", "rep1"),
    }
    named = [
        d.select(F.concat(F.lit(f"{source}_"), "entity").alias("entity"), F.lit(source).alias("source"), "n_matches")
        for source, d in parts.items()
    ]
    return union_all(named)
