"""Choosing the documents that resemble a target set, by importance resampling over word n-grams.

Every character other than letters and digits parts words, and separators become single
spaces.  An overlapped regular-expression scan then starts at each word and gives the
spans of all runs of words, which are counted by a hash.  A bucket is worth the logarithm
of how much more frequent it is in the target than in the documents.  A document's weight
is the mean over its features.  Adding noise of a Gumbel distribution to the weights and
taking the highest draws without replacement, in proportion to the weights' exponentials.

Texts are scanned once: the buckets of each document are written next to its id and read
for the counts and again for the weights.  Only the counts of the buckets reach the driver.

A null text has no words.  Documents without features have weight 0.  A null id counts as
the empty text in the noise.  Repeated rows are rows of their own and may both be drawn.
Empty documents give an empty result; an empty target counts every feature once.  Columns
other than the id and the text are not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.functions.ranking import global_row_number
from profilelink.session import materialize

#: Bytes that part words become spaces: all ASCII characters but digits and lower-case letters.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def run_patterns(longest: int) -> list[regex.Pattern]:
    """For 1 to ``longest`` words: a run of so many words, from a word's start to a word's end."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(longest)]


def feature_buckets(text: bytes | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """(number of words, bucket of each run of words) of a whole text."""
    line = b" ".join((text or b"").lower().translate(WORD_BYTES).split())
    hashes = [np.fromiter(map(crc32, map(itemgetter(0), p.finditer(line, overlapped=True))), np.uint32) for p in patterns]
    return len(hashes[0]), np.concatenate(hashes) % buckets


def scanned(texts: DataFrame, longest: int, buckets: int, name: str) -> DataFrame:
    """Written table (id, n_words, n_features, features) of (id, text) rows; features are packed bucket numbers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, kind = run_patterns(longest), np.min_scalar_type(buckets - 1)
        for batch in batches:
            found = [feature_buckets(t.as_py(), patterns, buckets) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([len(f) for _, f in found], pa.int64()),
                 pa.array([f.astype(kind).tobytes() for _, f in found], pa.binary())], ["id", "n_words", "n_features", "features"])

    id_type = texts.schema["id"].dataType.simpleString()
    plain = texts.select("id", F.col("text").cast("binary").alias("text"))
    return materialize(plain.mapInArrow(scan, f"id {id_type}, n_words long, n_features long, features binary"), name)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows; at most one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), np.min_scalar_type(buckets - 1)), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the documents."""
    n, all_, all_target = len(counts), float(counts.sum()), float(target.sum())
    ratio = (target + 1.0) * (all_ + n) / ((counts + 1.0) * (all_target + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000,
              seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every document; rank is null for those not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn.
    """
    features = scanned(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), longest, buckets, "features")
    wanted = scanned(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), longest, buckets, "target-features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(p.as_py(), np.min_scalar_type(buckets - 1)) for p in batch.column(3)]
            weights = [int(gains[p].sum()) // len(p) if len(p) else 0 for p in parts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], ["id", "n_words", "n_features", "weight"])

    id_type = features.schema["id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "scores")
    eligible = F.col("n_words") >= least_words
    n_drawn = percent * scored.filter(eligible).count() // 100
    placed = global_row_number(scored, "place", [F.when(eligible, 0).otherwise(1), F.desc("score"), F.col("id")])
    return placed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a quarter of the documents by their likeness to the benchmark texts."""
    tables = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    return resampled(*tables).select("doc_id", "n_features", "weight", "score", "rank")
