"""Similarity joins against brute force on small sets built here, with copies and odd rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from profilelink.operators import simjoin


def jd(a, b):
    a, b = set(a), set(b)
    return 1.0 - len(a & b) / len(a | b)


def brute_self(sets, thr):
    out = {}
    for (e1, t1), (e2, t2) in itertools.combinations(sorted(sets.items()), 2):
        if t1 and t2 and jd(t1, t2) < thr:
            out[(min(e1, e2), max(e1, e2))] = jd(t1, t2)
    return out


def random_sets(seed, n=120, vocab=30):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(vocab)]
    sets = {}
    for i in range(n):
        k = rnd.randint(1, 8)
        # Skewed token popularity: low indices are frequent.
        sets[f"e{i:03d}"] = sorted({words[min(int(rnd.expovariate(0.25)), vocab - 1)] for _ in range(k)})
    for i in range(10):  # exact copies
        sets[f"c{i:03d}"] = list(sets[f"e{i:03d}"])
    sets["empty"] = []
    sets["a,b c"] = ["w1", "w2"]  # an id with a comma and a space
    return sets


def to_df(spark, sets):
    return spark.createDataFrame(list(sets.items()), "entity string, tokens array<string>")


@pytest.mark.parametrize("thr", [0.2, 0.4, 0.45, 0.75, 0.8, 1.0])
def test_exact_self_join_equals_brute_force(spark, thr):
    sets = random_sets(7)
    got = {(r.entity1, r.entity2): r.distance for r in simjoin.exact_self_join(to_df(spark, sets), thr).collect()}
    want = brute_self(sets, thr)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


@pytest.mark.parametrize("thr", [0.2, 0.4, 0.6, 0.8])
def test_keys_of_several_tokens_lose_no_pair(spark, monkeypatch, thr):
    monkeypatch.setattr(simjoin, "RARE", 3)
    sets = random_sets(11, 150)
    got = {(r.entity1, r.entity2) for r in simjoin.exact_self_join(to_df(spark, sets), thr).collect()}
    assert got == set(brute_self(sets, thr))


def test_sets_that_share_only_frequent_tokens_are_not_compared(spark):
    rnd = random.Random(5)
    sets = {f"e{i:04d}": sorted(rnd.sample([f"w{j:02d}" for j in range(60)], 12)) for i in range(1000)}
    near = brute_self(sets, 0.447)
    numbered = simjoin._numbered(simjoin.collapse_identical(to_df(spark, sets))[0])
    assert len(near) <= simjoin._candidates([numbered], 1 - 0.447).count() < 1000 * 10


def test_few_sets_share_a_key_at_a_wide_threshold(spark, monkeypatch):
    monkeypatch.setattr(simjoin, "RARE", 3)
    rnd = random.Random(6)
    sets = {f"e{i:04d}": sorted(rnd.sample([f"w{j:03d}" for j in range(300)], 12)) for i in range(1000)}
    numbered = simjoin._numbered(simjoin.collapse_identical(to_df(spark, sets))[0])
    tokens = numbered.select(F.explode("tokens").alias("token"))
    frequency = tokens.groupBy(F.xxhash64("token").alias("h")).agg(F.count(F.lit(1)).alias("df"))
    keys = simjoin._keyed(numbered, frequency, 1000, 0.4).groupBy("key").count()
    assert keys.agg(F.sum(F.col("count") * F.col("count"))).first()[0] < 1000 * 100


def test_keys_and_parity_bits_are_computed_once_for_each_set(spark):
    numbered = simjoin._numbered(simjoin.collapse_identical(to_df(spark, random_sets(2)))[0])
    frequency = spark.createDataFrame([(1, 1)], "h long, df long")
    plan = simjoin._keyed(numbered, frequency, 100, 0.6)._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" not in plan.split("Generate explode(flatten(")[0]
    assert "size(flatten(" not in plan


def test_strict_threshold(spark):
    sets = {"a": ["color", "name", "size"], "b": ["color", "name", "size", "weight"]}
    df = to_df(spark, sets)
    assert simjoin.exact_self_join(df, 0.25).count() == 0
    assert simjoin.exact_self_join(df, 0.2500001).count() == 1


@pytest.mark.parametrize("thr", [0.447, 1.0])
def test_exact_cross_join_equals_brute_force(spark, thr):
    left, right = random_sets(1, 80), random_sets(2, 90)
    right = {f"r_{k}": v for k, v in right.items()}
    rows = simjoin.exact_cross_join(to_df(spark, left), to_df(spark, right), thr).collect()
    got = {(r.left_id, r.right_id): r.distance for r in rows}
    want = {(a, b): jd(ta, tb) for a, ta in left.items() for b, tb in right.items() if ta and tb and jd(ta, tb) < thr}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_minhash_is_subset_with_high_recall(spark):
    sets = random_sets(3, 200)
    exact = set(brute_self(sets, 0.40))
    got = {(r.entity1, r.entity2) for r in simjoin.minhash_self_join(to_df(spark, sets), 0.40).collect()}
    assert got <= exact
    zero = {k for k, v in brute_self(sets, 0.40).items() if v == 0.0}
    assert zero <= got
    assert len(got) >= 0.85 * len(exact)


def test_identical_sets_collapse(spark):
    sets = {f"x{i:04d}": ["same", "profile"] for i in range(300)}
    sets["other"] = ["different"]
    reps, members = simjoin.collapse_identical(to_df(spark, sets))
    assert reps.count() == 2
    pairs = simjoin.exact_self_join(to_df(spark, sets), 0.4)
    assert pairs.count() == 300 * 299 // 2


def test_nearest_exact_equals_brute_force(spark):
    left, right = random_sets(4, 60), random_sets(5, 40)
    right = {f"r_{k}": v for k, v in right.items()}
    got = {}
    for r in simjoin.nearest_exact(to_df(spark, left), to_df(spark, right), 5).collect():
        got.setdefault(r.right_id, []).append((r.rank, r.left_id, round(r.distance, 12)))
    want = {}
    for b, tb in right.items():
        if not tb:
            continue
        cands = sorted((jd(ta, tb), a) for a, ta in left.items() if ta and jd(ta, tb) < 1.0)[:5]
        if cands:
            want[b] = [(i + 1, a, round(d, 12)) for i, (d, a) in enumerate(cands)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_canonical_pairs(spark):
    raw = spark.createDataFrame(
        [("b", "a", 0.1), ("a", "b", 0.1), ("a", "a", 0.0), ("long", "s", 0.3), ("s", "long", 0.3)],
        "a string, b string, distance double",
    )
    by_bytes = {(r.entity1, r.entity2) for r in simjoin.canonical_pairs(raw).collect()}
    by_len = {(r.entity1, r.entity2) for r in simjoin.canonical_pairs(raw, by="length").collect()}
    assert by_bytes == {("a", "b"), ("long", "s")}
    assert by_len == {("a", "b"), ("s", "long")}


def test_pairs_of_copies_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(simjoin, "COPIES_TOGETHER", 4)
    members = [(f"a{i:02d}", "a00") for i in range(30)] + [(f"b{i:02d}", "b00") for i in range(20)] + [("c", "c")]
    links = spark.createDataFrame([("a00", "b00", 0.25), ("b00", "c", 0.5)], "rep1 string, rep2 string, distance double")
    found = simjoin.expand_self_pairs(links, spark.createDataFrame(members, "entity string, rep string"))
    rows = found.collect()
    apart = {("a", "a"): 0.0, ("b", "b"): 0.0, ("a", "b"): 0.25, ("b", "c"): 0.5}
    names = sorted(e for e, _ in members)
    wanted = {(x, y, apart[x[0], y[0]]) for x in names for y in names if x < y and (x[0], y[0]) in apart}
    assert len(rows) == len(wanted) and {tuple(r) for r in rows} == wanted
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.rindex("Generate explode") < plan.index("Exchange")  # listed after the last shuffle
