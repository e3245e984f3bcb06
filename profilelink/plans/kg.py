"""Knowledge-graph jobs over a ``kg_lines`` table of raw N-Triples lines.

Every function takes (spark, data_dir) and returns a lazy DataFrame (model
fits, vocabulary caps and component rounds run their own small jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.functions.text import local_name
from profilelink.operators import clusters, evaluate, features, identities, schema, simjoin, triples
from profilelink.operators.centers import center_clusters
from profilelink.operators.graph import connected_components
from profilelink.operators.pairwise import near_components, near_pairs
from profilelink.operators.profiles import fact_values, profiles_from_facts
from profilelink.plans.common import Linked, link_entities, materialize, table
from profilelink.plans.runs import RunFolder
from profilelink.sinks import writers
from profilelink.sources import ntriples

KB_NAMESPACE = "http://kb.example.org/resource/"
MIRROR_NAMESPACE = "http://data.example.net/entity/"
# Strict distance thresholds per fact profile mode.
PRESET_THRESHOLDS = {"objects": 0.80, "filtered": 0.75, "predicates_objects": 0.75, "spo": 0.75}


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ntriples.parse_lines(table(spark, data_dir, "kg_lines"))


def valid(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ntriples.valid_triples(parsed_lines(spark, data_dir), keep)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.clean_facts(valid(spark, data_dir))


# ------------------------------------------------------------ reading -----

def read_ntriples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid lines as typed triples (repeats kept).

    The run's folder gets all lines as ``parsed``, ``set_aside``, every other line with its status and reason, and
    ``report``, the numbers of malformed and skipped (blank or comment) lines per source.
    """
    run = RunFolder(spark, "read-ntriples", out_dir)
    parsed = run.step("parsed", lambda: _parsed_once(spark, data_dir))
    rest = run.step("set_aside", lambda: parsed.filter("status != 'valid'").select("line_id", "source", "status", "reason", "line"))
    run.step("report", lambda: rest.groupBy("source").agg(
        F.count_if(F.col("status") == "malformed").alias("n_malformed"), F.count_if(F.col("status") == "skipped").alias("n_skipped")
    ))
    return ntriples.valid_triples(parsed)


def _parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines with their status and terms, to be written; the text only of lines that are not valid."""
    parsed = parsed_lines(spark, data_dir)
    return parsed.select("line_id", "source", "status", "reason", *ntriples.TRIPLE_COLUMNS, F.when(F.col("status") != "valid", F.col("line")).alias("line"))


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each load stage, from raw lines to profiled subjects."""
    p = parsed_lines(spark, data_dir)
    stage = p.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("status") == "skipped", 1).otherwise(0)).alias("n_skipped"),
        F.sum(F.when(F.col("status") == "malformed", 1).otherwise(0)).alias("n_malformed"),
        F.sum(F.when(F.col("status") == "valid", 1).otherwise(0)).alias("n_valid"),
    )
    v = ntriples.valid_triples(p)
    n_distinct = triples.distinct_triples(v).agg(F.count(F.lit(1)).alias("n_distinct_triples"))
    per_s = triples.clean_facts(v).groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    fact_stats = per_s.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_clean_facts"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.coalesce(F.max("n"), F.lit(0)).alias("max_facts_per_subject"),
    )
    # Three one-row aggregates side by side (each a single row, joined on a constant key).
    key = F.lit(1).alias("_k")
    out = stage.select(key, "*").join(n_distinct.select(key, "*"), "_k").join(fact_stats.select(key, "*"), "_k")
    cols = ["n_lines", "n_skipped", "n_malformed", "n_valid", "n_distinct_triples", "n_clean_facts", "n_subjects",
            "max_facts_per_subject"]
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ----------------------------------------------------------- cleaning -----

def triples_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).select("s", "p", "o")


def triples_clean_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.clean_facts_schema(valid(spark, data_dir)).select("s", "p", "o")


def local_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.local_names(valid(spark, data_dir))


def literal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples.literal_values(valid(spark, data_dir))


def triples_of_type(spark: SparkSession, data_dir: str, types: tuple[str, ...] = ("Person",)) -> DataFrame:
    return triples.facts_of_type(facts(spark, data_dir), types).select("s", "p", "o")


def distinct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct valid triples, written once for the steps of a job."""
    return materialize(triples.distinct_triples(valid(spark, data_dir)))


def _identity_groups(facts: DataFrame) -> DataFrame:
    """(iri, group_id) of the IRIs that sameAs facts connect."""
    return materialize(connected_components(triples.same_as_edges(facts), None, "iri", "group_id"))


def sameas_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected identity groups of sameAs IRIs: (iri, group_id, size)."""
    comp = _identity_groups(valid(spark, data_dir))
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "group_id").select("iri", "group_id", "size")


def kg_identity_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with the IRIs of each identity group merged into the least one, and how many subjects stated them."""
    facts = distinct_facts(spark, data_dir)
    return identities.merged_facts(facts.filter(~F.col("predicate").endswith("#sameAs")), _identity_groups(facts))


def kg_fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(group_id, predicate, object, subjects): different values that IRIs declared the same state where only one can hold."""
    facts = distinct_facts(spark, data_dir)
    stated = facts.filter(~F.col("predicate").endswith("#sameAs") & ~F.col("subject").startswith("_:"))
    return identities.conflicting_facts(stated, _identity_groups(facts))


def kg_facts_by_predicate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the distinct facts so that those of one predicate can be read alone: (predicate, n_facts, n_subjects, n_objects)."""
    path = writers.write_by_predicate(triples.distinct_triples(valid(spark, data_dir)), out_dir)
    return schema.predicate_counts(writers.read_by_predicate(spark, path))


def kg_type_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicates that the subjects of each type use, how many do, and what they point to."""
    return schema.type_schema(distinct_facts(spark, data_dir))


# ----------------------------------------------------------- profiles -----

def _profile(mode: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return profiles_from_facts(facts(spark, data_dir), mode)

    run.__name__ = f"profile_{mode}"
    run.__doc__ = f"Subject profiles in the '{mode}' mode: (entity, attributes)."
    return run


profile_objects = _profile("objects")
profile_filtered = _profile("filtered")
profile_predicates_objects = _profile("predicates_objects")
profile_subject_objects = _profile("subject_objects")
profile_spo = _profile("spo")
profile_predicates = _profile("predicates")
profile_predicates_chars = _profile("predicates_chars")


def profile_sample(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int = 7) -> DataFrame:
    """Each object profile kept independently with probability ``fraction``.

    The draw is a hash of (seed, entity), so it does not depend on partitioning
    and is repeatable.
    """
    prof = profile_objects(spark, data_dir)
    u = F.xxhash64(F.lit(seed), F.col("entity")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return prof.filter(u < F.lit(fraction))


# ------------------------------------------------------------- tokens -----

def object_counts(spark: SparkSession, data_dir: str, mode: str = "objects") -> DataFrame:
    """(entity, token, tf) of the stop-word-filtered tokens of each subject's profile."""
    return features.token_counts(fact_values(facts(spark, data_dir), mode))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokens(profile_objects(spark, data_dir))


def tokens_no_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokens_no_stop(profile_objects(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.vocabulary_size(object_counts(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_vocabulary_size(object_counts(spark, data_dir))


def approx_top_tokens(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return features.top_tokens(object_counts(spark, data_dir), k)


def vocabulary_top(spark: SparkSession, data_dir: str, share: float = 0.70) -> DataFrame:
    return features.capped_vocabulary(materialize(object_counts(spark, data_dir)), share)


def count_vectors(spark: SparkSession, data_dir: str, share: float = 0.70) -> DataFrame:
    counts = materialize(object_counts(spark, data_dir))
    return features.count_vectors(counts, features.capped_vocabulary(counts, share))


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(object_counts(spark, data_dir))
    n = features.vocabulary_size(counts).first()["vocab_size"]
    return features.hashed_tf(counts, max(1, int(n)))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir)
    n_entities = f.select("s").distinct().count()
    return features.tfidf(features.token_counts(fact_values(f, "objects")), n_entities)


# --------------------------------------------------------- clustering -----

def predicate_links(clean: DataFrame, share: float | None = 0.70, threshold: float = 0.40) -> Linked:
    """Subjects of clean facts linked by their character-deduplicated predicate profiles."""
    return link_entities(features.token_counts(fact_values(clean, "predicates_chars")), threshold, share)


def entity_clustering_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> RunFolder:
    """From lines to clustered subjects, every table kept in the run's folder.

    ``parsed``: all lines; ``quarantine``: malformed ones; ``facts``: clean facts, from which a run that was cut
    short goes on; ``assignment``: (entity, cluster_id); ``report``: numbers of entities and
    clusters, and the silhouette over count vectors.
    """
    run = RunFolder(spark, "entity-clustering", out_dir)
    if not run.has("facts"):
        parsed = run.step("parsed", lambda: _parsed_once(spark, data_dir))
        run.step("quarantine", lambda: ntriples.quarantine(parsed))
        run.step("facts", lambda: triples.clean_facts(ntriples.valid_triples(parsed)).select("s", "p", "o"))
    clean = run.read("facts")
    if not run.has("report"):
        linked = predicate_links(clean)
        assigned = run.step("assignment", linked.assignment)
        run.step("report", lambda: evaluate.silhouette_sparse(linked.count_vectors(), assigned))
    return run


def rdf_entity_clustering(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(entity, cluster_id): subjects clustered by predicate profiles at distance < 0.40, 0.70 vocabulary."""
    return entity_clustering_run(spark, data_dir, out_dir).read("assignment")


def kg_type_discovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(entity, center, distance, n_members): kinds of subjects by the predicates they use, each around a typical one.

    The run's folder keeps this ``assignment`` and a ``report`` with the numbers of entities and clusters.
    """
    run = RunFolder(spark, "type-discovery", out_dir)

    def assignment() -> DataFrame:
        linked = predicate_links(facts(spark, data_dir), share=None)
        return center_clusters(linked.rep_links, linked.reps, linked.members)

    assigned = run.step("assignment", assignment)
    run.step("report", lambda: clusters.cluster_counts(assigned, "center"))
    return assigned


def rdf_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity1, entity2, distance): similar subjects by predicate profile, full vocabulary, distance < 0.45."""
    return predicate_links(facts(spark, data_dir), share=1.00, threshold=0.45).entity_pairs()


def cluster_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean fact with the cluster of its subject."""
    run = entity_clustering_run(spark, data_dir)
    f = run.read("facts").select(F.col("s").alias("entity"), F.col("p").alias("predicate"), F.col("o").alias("object"))
    return f.join(run.read("assignment"), "entity").select("cluster_id", "entity", "predicate", "object")


def silhouette_kg_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the predicate-profile clusters over their count vectors."""
    return entity_clustering_run(spark, data_dir).read("report")


def preset_mode_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact self joins of subject profiles for each mode at its preset threshold."""
    f = materialize(facts(spark, data_dir).select("s", "p", "o"))
    out = None
    for mode, thr in PRESET_THRESHOLDS.items():
        counts = features.token_counts(fact_values(f, mode))
        if mode == "spo":
            # The profile is prefixed by the subject's own name, which adds its tokens.
            own = f.select(F.col("s").alias("entity"), F.col("s").alias("value")).distinct()
            counts = counts.unionByName(features.token_counts(own)).groupBy("entity", "token").agg(F.sum("tf").alias("tf"))
        pairs = near_pairs(features.token_sets(counts), thr).select(F.lit(mode).alias("mode"), "*")
        out = pairs if out is None else out.unionByName(pairs)
    return out


def kb_mirror_linkage(spark: SparkSession, data_dir: str, threshold: float = PRESET_THRESHOLDS["objects"]) -> DataFrame:
    """Knowledge-base subjects linked to mirror-namespace subjects by similar object profiles."""
    f = facts(spark, data_dir)
    vals = fact_values(f.withColumn("s", F.col("subject")), "objects")
    counts = features.token_counts(vals)
    sets = features.token_sets(counts)
    left = sets.filter(F.col("entity").startswith(KB_NAMESPACE))
    right = sets.filter(F.col("entity").startswith(MIRROR_NAMESPACE))
    pairs = simjoin.exact_cross_join(left, right, threshold, "kb_iri", "mirror_iri")
    return pairs.select(
        local_name("kb_iri").alias("kb_entity"), local_name("mirror_iri").alias("mirror_entity"), "distance"
    )


def _near_clusters(sets: DataFrame, threshold: float) -> DataFrame:
    """(entity, cluster_id): connected components of token sets that need to share only few tokens to be linked."""
    reps, members = simjoin.collapse_identical(sets)
    return members.join(near_components(reps, threshold), "rep").select("entity", "cluster_id")


def sameas_agreement(spark: SparkSession, data_dir: str, threshold: float = PRESET_THRESHOLDS["objects"]) -> DataFrame:
    """How many sameAs pairs the object-profile links (distance < 0.80) connect directly or by cluster."""
    v = valid(spark, data_dir)
    truth = (
        triples.same_as_edges(v)
        .select(local_name("src").alias("a"), local_name("dst").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )
    clean = materialize(triples.clean_facts(v).select("s", "p", "o"))
    counts = features.token_counts(fact_values(clean, "objects"))
    sets = materialize(features.token_sets(counts).filter(F.size("tokens") > 0))
    profiled = clean.select(F.col("s").alias("entity")).distinct()
    assign = materialize(_near_clusters(sets, threshold))
    t = truth
    for side in ("a", "b"):
        t = t.join(sets.select(F.col("entity").alias(side), F.col("tokens").alias(f"set_{side}")), side, "left")
    t = t.withColumn("linked", (simjoin.jaccard_distance(F.col("set_a"), F.col("set_b")) < F.lit(threshold)).cast("int")).drop("set_a", "set_b")
    ca = assign.select(F.col("entity").alias("a"), F.col("cluster_id").alias("ca"))
    cb = assign.select(F.col("entity").alias("b"), F.col("cluster_id").alias("cb"))
    t = t.join(ca, "a", "left").join(cb, "b", "left")
    t = t.join(profiled.select(F.col("entity").alias("a"), F.lit(1).alias("pa")), "a", "left")
    t = t.join(profiled.select(F.col("entity").alias("b"), F.lit(1).alias("pb")), "b", "left")
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_truth"),
        F.coalesce(F.sum(F.coalesce("linked", F.lit(0))), F.lit(0)).cast("bigint").alias("n_linked"),
        F.coalesce(F.sum(F.when(F.col("ca") == F.col("cb"), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_same_cluster"),
        F.coalesce(F.sum(F.when(F.col("pa").isNull() | F.col("pb").isNull(), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_missing"),
    )


def typed_subject_clustering(spark: SparkSession, data_dir: str, type_name: str = "Person",
                             threshold: float = 0.75) -> DataFrame:
    """(entity, cluster_id) for subjects of one type, by predicate-object profiles."""
    v = valid(spark, data_dir)
    typed = (
        v.filter(F.col("predicate").endswith("#type") & (F.col("object_kind") == "iri"))
        .filter(local_name("object") == F.lit(type_name))
        .filter(~F.col("subject").startswith("_:"))
        .select(local_name("subject").alias("s"))
        .distinct()
    )
    f = triples.clean_facts(v).join(typed, "s", "left_semi")
    counts = features.token_counts(fact_values(f, "predicates_objects"))
    return _near_clusters(materialize(features.token_sets(counts)), threshold)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded at least a day before the latest load time of any earlier line."""
    from profilelink.functions.ranking import global_running_max

    lines = table(spark, data_dir, "kg_lines").select("line_id", "source", "loaded_at")
    run = global_running_max(lines, F.col("line_id"), "loaded_at", "_prev_max", exclusive=True)
    late_us = F.unix_micros("_prev_max") - F.unix_micros("loaded_at")
    return run.filter(late_us >= F.lit(86400 * 1000000)).select(
        "line_id", "source", "loaded_at", F.floor(late_us / F.lit(1000000)).cast("bigint").alias("lateness_s")
    )


# --------------------------------------------------------------- sinks ----

def write_ntriples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct valid triples as N-Triples text files and read the lines back."""
    path = writers.write_ntriples(valid(spark, data_dir), out_dir)
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_raw_triples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one tab-separated line per valid input line and read the lines back."""
    path = writers.write_raw_triples(valid(spark, data_dir), out_dir)
    return spark.read.text(path).withColumnRenamed("value", "line")
