"""Text features of profiles: tokens, stop-word removal, vocabularies and vectors.

Vectors are kept in long form, one row per (entity, token) with its count, so
they stay distributed and sparse whatever the vocabulary size; MLlib vectors
are built from them only where an MLlib estimator needs them.

Token counts can be computed per fact value instead of per profile text:
profiles join values with a space, which is a token boundary, so the tokens of
a profile are exactly the tokens of its values.  This keeps a subject with a
huge number of facts from ever being one long string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.functions.ranking import global_row_number
from profilelink.functions.text import remove_stop_words, tokenize
from profilelink.session import exploded_once

# Tokens left out when the vocabulary is counted (they still take part in ranking).
VOCABULARY_EXCLUDED = ("-", "/")


def tokens(profiles: DataFrame, text_col: str = "attributes", out: str = "words") -> DataFrame:
    """(entity, words): lower-case tokens in order, repeats kept."""
    return profiles.select("entity", tokenize(text_col).alias(out))


def tokens_no_stop(profiles: DataFrame, text_col: str = "attributes", out: str = "filtered_words") -> DataFrame:
    """(entity, filtered_words): tokens without English stop words, order and repeats kept."""
    return profiles.select("entity", remove_stop_words(tokenize(text_col)).alias(out))


def token_counts(values: DataFrame, text_col: str = "value", stop_words: bool = True) -> DataFrame:
    """(entity, token, tf): occurrences of each token in each entity's texts.

    ``values`` may hold several rows per entity (one per fact or per source
    row); their tokens are added up.  Partial aggregation runs before the
    shuffle, so a subject with many facts never becomes one hot row.
    """
    toks = tokenize(text_col)
    if stop_words:
        toks = remove_stop_words(toks)
    ex = exploded_once(values.select("entity", text_col), toks, "token")
    return ex.groupBy("entity", "token").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: vocab_size = distinct tokens, not counting '-' and '/'."""
    return (
        counts.filter(~F.col("token").isin(*VOCABULARY_EXCLUDED))
        .agg(F.countDistinct("token").alias("vocab_size"))
        .select(F.coalesce(F.col("vocab_size"), F.lit(0)).cast("bigint").alias("vocab_size"))
    )


def approx_vocabulary_size(counts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: n_tokens_est by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return counts.filter(~F.col("token").isin(*VOCABULARY_EXCLUDED)).agg(
        F.approx_count_distinct("token", rsd).cast("bigint").alias("n_tokens_est")
    )


def token_stats(counts: DataFrame) -> DataFrame:
    """(token, term_freq, doc_freq) over the whole corpus."""
    return counts.groupBy("token").agg(
        F.sum("tf").cast("bigint").alias("term_freq"), F.count(F.lit(1)).cast("bigint").alias("doc_freq")
    )


def cap_size(vocab_size: int, share: float) -> int:
    """Number of tokens kept for a vocabulary share: floor(share * V + 0.5), at least 1."""
    import math

    return max(1, int(math.floor(share * vocab_size + 0.5)))


def capped_vocabulary(counts: DataFrame, share: float = 0.70) -> DataFrame:
    """The most frequent tokens, as many as ``share`` of the vocabulary size.

    Ranked by term frequency descending, ties by token ascending; rank is
    1-based and dense.  Numbering is distributed (range partition plus
    per-partition offsets), never a single-partition window.  The vocabulary
    size is computed first (one small job) to fix the cap.
    """
    v = vocabulary_size(counts).first()["vocab_size"]
    k = cap_size(int(v), share)
    stats = token_stats(counts)
    ranked = global_row_number(stats, "rank", [F.col("term_freq").desc(), F.col("token").asc()])
    return ranked.filter(F.col("rank") <= k).select(
        "token", "term_freq", "doc_freq", F.col("rank").cast("int").alias("rank")
    )


def top_tokens(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent tokens with their exact counts (a distributed top-k)."""
    stats = counts.groupBy("token").agg(F.sum("tf").cast("bigint").alias("term_freq_est"))
    return stats.orderBy(F.col("term_freq_est").desc(), F.col("token").asc()).limit(k)


def restrict_to_vocabulary(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Keep only (entity, token) rows whose token is in the vocabulary (a semi join)."""
    return counts.join(vocab.select("token"), "token", "left_semi")


def count_vectors(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Long-form count vectors: (entity, token, vocab_index = rank - 1, count)."""
    return counts.join(vocab.select("token", (F.col("rank") - 1).cast("int").alias("vocab_index")), "token").select(
        "entity", "token", "vocab_index", F.col("tf").cast("bigint").alias("count")
    )


def hashed_tf(counts: DataFrame, num_buckets: int) -> DataFrame:
    """Hashed term frequencies: (entity, bucket, count) with the buckets of MLlib's HashingTF.

    Each distinct token is hashed once, as a text of its own, and joined back.
    """
    from pyspark.ml.feature import HashingTF

    hasher = HashingTF(numFeatures=max(1, int(num_buckets)), inputCol="words", outputCol="hashed")
    words = counts.select("token").distinct().withColumn("words", F.array("token"))
    buckets = hasher.transform(words).select("token", F.unwrap_udt("hashed")["indices"][0].alias("bucket"))
    return (
        counts.join(buckets, "token")
        .groupBy("entity", "bucket")
        .agg(F.sum("tf").cast("bigint").alias("count"))
    )


def tfidf(counts: DataFrame, n_entities: int) -> DataFrame:
    """TF-IDF weight tf * ln((N + 1) / (df + 1)) of every (entity, token); N = number of entities."""
    df_ = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return counts.join(df_, "token").select(
        "entity",
        "token",
        F.col("tf").cast("bigint").alias("tf"),
        (F.col("tf") * F.log(F.lit(float(n_entities + 1)) / (F.col("df") + 1))).alias("weight"),
    )


def token_sets(counts: DataFrame) -> DataFrame:
    """(entity, tokens): the sorted distinct token array of every entity with at least one token."""
    return counts.groupBy("entity").agg(F.array_sort(F.collect_set("token")).alias("tokens"))


def mllib_vectors(
    long_form: DataFrame, size: int, index_col: str = "vocab_index", value_col: str = "count", out: str = "features"
) -> DataFrame:
    """(entity, features): MLlib sparse vectors of length ``size`` from long-form rows.

    Only the per-entity assembly of one vector runs in Python (a small helper
    on rows Spark has already grouped); the vocabulary never goes to the driver.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    def build(kv):
        return SparseVector(size, [int(r[0]) for r in kv], [float(r[1]) for r in kv])

    to_vector = F.udf(build, VectorUDT())
    grouped = long_form.groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct(F.col(index_col).alias("i"), F.col(value_col).cast("double").alias("v")))).alias("_kv")
    )
    return grouped.select("entity", to_vector("_kv").alias(out))
