"""Shared pieces of the end-to-end jobs: table loading, materialising, link-and-cluster."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.operators import clusters, features, simjoin
from profilelink.session import materialize as write_and_read


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate result to the shared checkpoint folder and cut its lineage."""
    return write_and_read(df, "stage")


@dataclass
class Linked:
    """Everything a link-and-cluster run produces, for reuse by several reports."""

    counts: DataFrame  # (entity, token, tf) after the vocabulary cap
    vocab: DataFrame | None  # (token, term_freq, doc_freq, rank) or None without a cap
    reps: DataFrame  # (rep, tokens, n, copies)
    members: DataFrame  # (entity, rep)
    rep_links: DataFrame  # (rep1, rep2, distance)

    def entity_pairs(self) -> DataFrame:
        return simjoin.expand_self_pairs(self.rep_links, self.members)

    def assignment(self) -> DataFrame:
        return clusters.entity_clusters(self.rep_links, self.reps, self.members)

    def count_vectors(self) -> DataFrame:
        return features.count_vectors(self.counts, self.vocab)


def link_entities(counts: DataFrame, threshold: float, share: float | None = None, method: str = "exact",
                  num_tables: int = 3, seed: int = 1) -> Linked:
    """Token counts -> optional vocabulary cap -> token sets -> links between distinct sets."""
    counts = materialize(counts)
    vocab = None
    if share is not None:
        vocab = materialize(features.capped_vocabulary(counts, share))
        counts = features.restrict_to_vocabulary(counts, vocab)
    sets = materialize(features.token_sets(counts))
    reps, members = simjoin.collapse_identical(sets)
    reps, members = materialize(reps), materialize(members)
    if method == "exact":
        links = simjoin.rep_self_links(reps, threshold)
    elif method == "minhash":
        links = simjoin.minhash_rep_self_links(reps, threshold, num_tables, seed)
    else:
        raise ValueError("method must be 'exact' or 'minhash'")
    return Linked(counts, vocab, reps, members, materialize(links))
