"""Importance resampling against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from profilelink.llm import importance_resampling
from tests.llm.tables import documents, odd_documents, prose

TEXTS = [None, "", "--- !", "One", "ÄB äb É1-2_3", "a\x00b\x7fc d", *(prose(i, i, "en" if i % 3 else "de") for i in range(1, 90)), prose(5, 50), prose(5, 50)]


def features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def plain_resampling(texts: list[str | None], target: list[str]) -> set[tuple]:
    def buckets(text):
        return [crc32(f.encode()) % 10_000 for f in features(text)]

    counts, wanted = (Counter(b for t in side for b in buckets(t)) for side in (texts, target))
    all_, all_wanted = sum(counts.values()), sum(wanted.values())
    rows = []
    for i, text in enumerate(texts):
        own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_ + 10_000) / ((counts[b] + 1) * (all_wanted + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(draw)))))
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))  # 20 words have 39 features
    ranks = {r[0]: rank for rank, r in enumerate(able[:len(able) // 4], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_job_equals_a_plain_version(spark, tmp_path):
    target = [prose(i, 40, "de") for i in range(5)]
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, target).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(r) for r in importance_resampling.benchmark_like_documents(spark, str(tmp_path)).collect()]
    assert len(got) == len(TEXTS) and set(got) == plain_resampling(TEXTS, target)


def test_scan_gives_every_run_of_words():
    patterns = importance_resampling.run_patterns(3)
    n, buckets = importance_resampling.feature_buckets(b"A b, b C d", patterns, 1 << 31)
    want = ["a", "b", "b", "c", "d", "a b", "b b", "b c", "c d", "a b b", "b b c", "b c d"]
    assert n == 5 and buckets.tolist() == [crc32(w.encode()) % (1 << 31) for w in want]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = importance_resampling.resampled(docs, docs, percent=100).collect()
    assert len(found) == 9 and {r["weight"] for r in found if r["doc_id"] in (1, 2, 7)} == {0}
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]  # repeated rows are drawn each
    assert importance_resampling.resampled(docs.limit(0), docs).collect() == []
    assert len(importance_resampling.resampled(docs, docs.limit(0)).filter(F.col("score").isNotNull()).collect()) == 9
