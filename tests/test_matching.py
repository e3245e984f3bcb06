"""One-to-one matching against a plain loop over the sorted pairs, and the catalogue built on it."""

from __future__ import annotations

import random

import pytest

from profilelink.operators import matching
from profilelink.operators.consolidate import merged_records, single_records, voted_records
from profilelink.plans import pubs
from profilelink.plans.common import table


def plain_matching(pairs):
    used_l, used_r, kept = set(), set(), set()
    for distance, left, right in sorted((d, a, b) for a, b, d in pairs):
        if left not in used_l and right not in used_r:
            used_l.add(left)
            used_r.add(right)
            kept.add((left, right, distance))
    return kept


@pytest.mark.parametrize("in_task", [200_000, 5])
def test_matching_equals_a_plain_loop(spark, monkeypatch, in_task):
    monkeypatch.setattr(matching, "PAIRS_IN_TASK", in_task)
    draw = random.Random(4)
    pairs = [(f"a{draw.randrange(60)}", f"b{draw.randrange(60)}", draw.randrange(8) / 8) for _ in range(200)]
    pairs = list({p[:2]: p for p in pairs}.values())  # a pair has one distance; many are equal
    chain = [(f"c{(i + 1) // 2}", f"d{i // 2}", i / 100) for i in range(24)]  # every pair waits for the one before
    pairs += chain + pairs[:5]
    found = matching.one_to_one(spark.createDataFrame(pairs, "left_id string, right_id string, distance double"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_matching(pairs)
    assert matching.one_to_one(found.limit(0)).collect() == []


def test_catalogue_lists_every_paper_once(spark, sf0001):
    pairs = [tuple(r) for r in pubs.exact_two_table_join(spark, sf0001).collect()]
    rows = pubs.pub_catalogue(spark, sf0001).collect()
    assert {(r["left_id"], r["right_id"], r["distance"]) for r in rows if r["distance"] is not None} == plain_matching(pairs)
    papers = {}
    for side, name in (("left_id", pubs.LEFT), ("right_id", pubs.RIGHT)):
        papers[side] = {r["id"]: r for r in table(spark, sf0001, name).collect()}
        assert sorted(r[side] for r in rows if r[side] is not None) == sorted(papers[side])
    for r in rows:
        sources = [papers[side][r[side]] for side in papers if r[side] is not None]
        for column in ("title", "authors", "venue", "year"):
            assert r[column] == next((s[column] for s in sources if s[column] is not None), None)


def test_merged_records_keep_empty_strings(spark):
    schema = "id string, name string, year string"
    left = single_records(spark.createDataFrame([("a", "", None), ("a", "", None), ("b", "x", "1"), (None, "lost", "1")], schema))
    right = single_records(spark.createDataFrame([("a", "n", "2"), ("c", None, None)], schema))
    matches = spark.createDataFrame([("a", "a", 0.1)], "left_id string, right_id string, distance double")
    found = {tuple(r) for r in merged_records(left, right, matches).collect()}
    assert found == {("a", "a", 0.1, "", "2"), ("b", None, None, "x", "1"), (None, "c", None, None, None)}


def test_votes_are_counted_per_column_and_id(spark):
    rows = [("1", "b", None), ("2", "a", "x"), ("3", "b", ""), ("3", "b", ""), ("4", "a", ""), ("5", "c", None), (None, "z", "z")]
    groups = spark.createDataFrame([(i, "g") for i in "1234"], "id string, cluster_id string")
    found = {tuple(map(str, r)) for r in voted_records(spark.createDataFrame(rows, "id string, name string, note string"), groups).collect()}
    assert found == {("1", "['1', '2', '3', '4']", "4", "a", ""), ("5", "['5']", "1", "c", "None")}
