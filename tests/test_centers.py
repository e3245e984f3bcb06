"""Clusters around centres against a plain loop over all pairs of sets."""

from __future__ import annotations

import random

from profilelink.functions import ENGLISH_STOP_WORDS
from profilelink.operators import simjoin
from profilelink.operators.centers import center_clusters
from profilelink.plans import kg
from profilelink.plans.runs import RunFolder


def plain_clusters(sets: dict[str, set[str]], threshold: float) -> set[tuple]:
    def distance(a, b):
        return 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    links = {a: {b for b in sets if b != a and distance(a, b) < threshold} for a in sets}
    order = sorted(sets, key=lambda e: (-len(links[e]), e))
    centers = []
    for e in order:
        if not links[e] & set(centers):
            centers.append(e)
    center = {e: e if e in centers else min((distance(e, c), order.index(c), c) for c in links[e] & set(centers))[2] for e in sets}
    sizes = list(center.values())
    return {(e, c, round(distance(e, c), 9), sizes.count(c)) for e, c in center.items()}


def test_centers_equal_a_plain_loop(spark):
    draw = random.Random(2)
    sets = {f"e{i}": {f"t{draw.randrange(9)}" for _ in range(draw.randrange(1, 7))} for i in range(150)}
    df = spark.createDataFrame([(e, sorted(s)) for e, s in sets.items()], "entity string, tokens array<string>")
    reps, members = simjoin.collapse_identical(df)
    rows = center_clusters(simjoin.rep_self_links(reps, 0.4), reps, members).collect()
    assert len(rows) == len(sets)
    assert {(r["entity"], r["center"], round(r["distance"], 9), r["n_members"]) for r in rows} == plain_clusters(sets, 0.4)


def test_kinds_of_subjects(spark, sf0001, tmp_path):
    found = kg.kg_type_discovery(spark, sf0001, f"{tmp_path}/run").collect()
    sets = {}
    for r in kg.profile_predicates_chars(spark, sf0001).collect():
        words = {w for w in r["attributes"].lower().split() if w not in ENGLISH_STOP_WORDS}
        if words:
            sets[r["entity"]] = words
    assert {(r["entity"], r["center"], round(r["distance"], 9), r["n_members"]) for r in found} == plain_clusters(sets, 0.4)
    report = RunFolder(spark, "", f"{tmp_path}/run").read("report").first()
    assert tuple(report) == (len(found), len({r["center"] for r in found}))
