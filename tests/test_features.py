"""Vocabulary cap, count vectors, hashed buckets and TF-IDF on small corpora built here."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF

from profilelink.operators import features


def corpus(spark):
    values = [("d1", "apple banana apple - /"), ("d2", "banana cherry"), ("d3", "cherry cherry date the")]
    return spark.createDataFrame(values, "entity string, value string")


def test_vocabulary_size_excludes_dash_and_slash(spark):
    counts = features.token_counts(corpus(spark))
    assert features.vocabulary_size(counts).first()["vocab_size"] == 4


def test_cap_size_rounds_half_up():
    assert features.cap_size(5, 0.70) == 4  # 3.5 rounds up
    assert features.cap_size(0, 0.70) == 1
    assert features.cap_size(10, 0.65) == 7  # 6.5 rounds up


def test_capped_vocabulary_ranking(spark):
    counts = features.token_counts(corpus(spark))
    vocab = [tuple(r) for r in features.capped_vocabulary(counts, 0.70).orderBy("rank").collect()]
    # cherry 3, apple 2, banana 2, then ties at 1 by token: '-', '/', 'date'; k = floor(0.7*4+0.5) = 3
    assert vocab == [("cherry", 3, 2, 1), ("apple", 2, 1, 2), ("banana", 2, 2, 3)]


def test_tfidf(spark):
    counts = features.token_counts(corpus(spark))
    rows = {(r.entity, r.token): r.weight for r in features.tfidf(counts, 3).collect()}
    assert rows[("d1", "apple")] == pytest.approx(2 * math.log(4 / 2))
    assert rows[("d2", "banana")] == pytest.approx(math.log(4 / 3))


def test_hashed_buckets_equal_mllib_hashing_tf(spark):
    counts = features.token_counts(corpus(spark), stop_words=False)
    ours = {(r["entity"], r["bucket"]): r["count"] for r in features.hashed_tf(counts, 16).collect()}
    df = spark.createDataFrame([("d1", ["apple", "banana", "apple", "-", "/"]), ("d2", ["banana", "cherry"]),
                                ("d3", ["cherry", "cherry", "date", "the"])], "entity string, words array<string>")
    ml = HashingTF(inputCol="words", outputCol="v", numFeatures=16).transform(df).collect()
    theirs = {(r.entity, int(i)): int(v) for r in ml for i, v in zip(r.v.indices, r.v.values)}
    assert ours == theirs
