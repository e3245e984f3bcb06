"""Keeping subject clusters current as batches of lines arrive.

A subject's token set is the union over its facts, so a batch only has to add its
own tokens.  Subjects with equal sets share one entry, and links are kept between
distinct sets, never between subjects.  A batch

1. stores the new sets of the subjects that it touches;
2. compares only those sets that were never seen before, with all known ones;
3. groups again only the clusters in which a set appeared or lost its last subject.

All state lies in committed batch folders.  A linker opened on an existing folder
goes on where the last one stopped, and a batch that was cut short is finished when
it is applied again.  Sets only grow, so days that wait together may be one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.operators import clusters, features, simjoin, triples
from profilelink.operators.graph import connected_components
from profilelink.operators.profiles import fact_values
from profilelink.plans.common import table
from profilelink.session import materialize, scratch_path
from profilelink.sources import ntriples
from profilelink.sources.ntriples import TRIPLE_COLUMNS
from profilelink.streaming import commits
from profilelink.streaming.upsert import each_day

THRESHOLD = 0.40
MEMBERS = "entity string, tokens array<string>, was string"
SETS = "entity string, tokens array<string>"
GROUPS = "set string, n bigint, label string"
LINKS = "a string, b string, distance double"


def subject_sets(facts: DataFrame) -> DataFrame:
    """(entity, tokens) of the predicate-character profiles of some facts."""
    named = facts.filter(~F.col("subject").startswith("_:")).select(*TRIPLE_COLUMNS)
    clean = triples.clean_facts(named)
    return features.token_sets(features.token_counts(fact_values(clean, "predicates_chars")))


class IncrementalLinker:
    """Clusters of subjects whose state is kept in a folder."""

    def __init__(self, spark: SparkSession, root: str, threshold: float = THRESHOLD):
        self.spark, self.root, self.threshold = spark, root.rstrip("/"), threshold

    def _read(self, name: str, schema: str) -> DataFrame:
        return commits.read_output(self.spark, self.root, name, schema)

    def _step(self, name: str, batch_key: str, rows) -> None:
        """Write and commit one output of a batch unless an earlier run did."""
        if batch_key not in commits.committed_batches(self.spark, self.root, name):
            commits.write_batch(rows(), self.root, name, batch_key)

    def apply(self, batch_lines: DataFrame, batch_key: str) -> None:
        """Add one batch; applying it again changes nothing.  Keys must rise from batch to batch."""
        done = commits.committed_batches(self.spark, self.root, "groups")
        if batch_key in done:
            return
        valid = ntriples.parse_lines(batch_lines).filter(F.col("status") == "valid")

        def members() -> DataFrame:
            touched = materialize(subject_sets(valid), "touched-subjects")
            known = self._read("members", MEMBERS).join(touched.select("entity"), "entity", "left_semi")
            newest = known.groupBy("entity").agg(F.max_by("tokens", F.size("tokens")).alias("known"))
            both = F.array_sort(F.array_union("tokens", F.coalesce("known", F.array().cast("array<string>"))))
            return touched.join(newest, "entity", "left").select("entity", both.alias("tokens"), F.array_join("known", " ").alias("was"))

        self._step("members", batch_key, members)
        now = commits.read_batch(self.spark, self.root, "members", batch_key, MEMBERS).filter("was is null or was != array_join(tokens, ' ')")

        def unseen() -> DataFrame:
            sets = now.select(F.array_join("tokens", " ").alias("entity"), "tokens").dropDuplicates(["entity"])
            return sets.join(self._read("sets", SETS).select("entity"), "entity", "left_anti")

        self._step("sets", batch_key, unseen)
        new = commits.read_batch(self.spark, self.root, "sets", batch_key, SETS)

        def links() -> DataFrame:
            return simjoin.exact_cross_join(new, self._read("sets", SETS), self.threshold, "a", "b").filter("a != b").select("a", "b", "distance")

        if not new.isEmpty():
            self._step("links", batch_key, links)
        self._step("groups", batch_key, lambda: self._regrouped(self._groups(max(done, default=None)), now))

    def _groups(self, batch_key: str | None) -> DataFrame:
        """(set, n, label) after a batch: the sets that subjects have, by how many, and the least set of their cluster."""
        if batch_key is None:
            return self.spark.createDataFrame([], GROUPS)
        return commits.read_batch(self.spark, self.root, "groups", batch_key, GROUPS)

    def _regrouped(self, before: DataFrame, moved: DataFrame) -> DataFrame:
        """The groups after some subjects moved from one set to another."""
        change = moved.select(F.array_join("tokens", " ").alias("set"), F.lit(1).alias("change")).unionByName(
            moved.filter("was is not null").select(F.col("was").alias("set"), F.lit(-1).alias("change")))
        change = change.groupBy("set").agg(F.sum("change").alias("change"))
        sets = before.join(change, "set", "full_outer").select(
            "set", (F.coalesce("n", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("n"), "label")
        sets = materialize(sets, "sets-now")  # new sets have no label yet, emptied ones have n = 0
        alive = sets.filter("n > 0")
        links = self._read("links", LINKS).select("a", "b")
        arrived = alive.filter("label is null").select("set")
        near = clusters.both_directions(links, "a", "b").join(arrived.withColumnRenamed("set", "entity"), "entity", "left_semi")
        touched = near.join(alive.select(F.col("set").alias("other"), "label"), "other").select("label").unionByName(sets.filter("n = 0").select("label"))
        touched = materialize(touched.filter("label is not null").distinct(), "touched-groups")
        region = materialize(alive.join(touched, "label", "left_semi").select("set", "n").unionByName(alive.filter("label is null").select("set", "n")), "region")
        for side in ("a", "b"):
            links = links.join(region.select(F.col("set").alias(side)), side, "left_semi")
        edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        labels = connected_components(edges, region.select("set"), "set", "label")
        return alive.filter("label is not null").join(touched, "label", "left_anti").select("set", "n", "label").unionByName(
            region.join(labels, "set").select("set", "n", "label"))

    def assignment(self) -> DataFrame:
        """(entity, cluster_id): the least subject among those linked through the sets that subjects have now."""
        newest = F.max_by(F.array_join("tokens", " "), F.size("tokens"))  # sets only grow
        current = self._read("members", MEMBERS).groupBy("entity").agg(newest.alias("set"))
        groups = self._groups(max(commits.committed_batches(self.spark, self.root, "groups"), default=None))
        named = materialize(current.join(groups, "set").select("entity", "label"), "labelled-subjects")
        least = named.groupBy("label").agg(F.min("entity").alias("cluster_id"))
        return named.join(least, "label").select("entity", "cluster_id")


def incremental_entity_linking(spark: SparkSession, data_dir: str, single_days: int = 7) -> DataFrame:
    """(entity, cluster_id) after loading the waiting days of the knowledge graph at once and the last ``single_days`` day by day."""
    lines = table(spark, data_dir, "kg_lines")
    linker = IncrementalLinker(spark, scratch_path(spark, "incremental-linking"))
    for last_day, batch in each_day(lines, single_days):
        linker.apply(batch, last_day)
    return linker.assignment()
