"""Whole jobs on small made-up tables: their results, and what they leave in the run's folder."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from profilelink.operators import clusters, simjoin
from profilelink.plans import crm, kg, pubs, restaurants
from profilelink.plans.runs import RunFolder
from profilelink.session import scratch_path

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
KB, MIRROR = kg.KB_NAMESPACE, kg.MIRROR_NAMESPACE
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def save(spark, **tables):
    """A data folder with the given (rows, schema) tables."""
    folder = scratch_path(spark, "made-up-tables")
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def save_csv(spark, header, **tables):
    folder = scratch_path(spark, "made-up-csv")
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.option("header", header).csv(f"{folder}/{name}")
    return folder


def kg_lines(spark, lines):
    data = [(i, "made-up.nt", line, LOADED) for i, line in enumerate(lines)]
    return save(spark, kg_lines=(data, "line_id bigint, source string, line string, loaded_at timestamp"))


# Two subjects with one pair of predicates, three with another one, a comment and a broken line.
PROFILE_LINES = [f'<{KB}{s}> <http://x.org/{p}> "{s}" .' for s, ps in
                 {"A": ["name", "knows"], "B": ["name", "knows"], "D": ["height"], "E": ["height"], "F": ["height"]}.items() for p in ps]
PROFILE_LINES += ["# a comment", f"<{KB}A> <http://x.org/name> ."]
PROFILE_CLUSTERS = [("A", "A"), ("B", "A"), ("D", "D"), ("E", "D"), ("F", "D")]


def test_reading_lines_sets_the_others_aside(spark):
    out = scratch_path(spark, "run")
    assert kg.read_ntriples(spark, kg_lines(spark, PROFILE_LINES), out).count() == 7
    run = RunFolder(spark, "", out)
    assert rows(run.read("set_aside").select("line_id", "status")) == [(7, "skipped"), (8, "malformed")]
    assert rows(run.read("report")) == [("made-up.nt", 1, 1)]


def test_entity_clustering_reports_and_restarts_from_facts(spark):
    run = kg.entity_clustering_run(spark, kg_lines(spark, PROFILE_LINES))
    assert rows(run.read("assignment")) == PROFILE_CLUSTERS
    assert rows(run.read("report")) == [(5, 2, 1.0)]
    assert [r.line_id for r in run.read("quarantine").collect()] == [8]
    cut_short = RunFolder(spark, "cut-short")
    for name in ("quarantine", "facts"):
        cut_short.step(name, lambda: run.read(name))
    assert rows(kg.rdf_entity_clustering(spark, "/no/such/folder", cut_short.root)) == PROFILE_CLUSTERS


def test_mirrored_subject_is_linked(spark):
    folder = kg_lines(spark, [
        f'<{KB}Ann> <http://x.org/name> "Ann Lee poet of northern lakes" .',
        f'<{MIRROR}A1> <http://x.org/name> "Ann Lee poet of northern lakes" .',
        f'<{KB}Bob> <http://x.org/name> "Bob" .',
        f'<{KB}Ann> <{SAME_AS}> <{MIRROR}A1> .',
        f'<{KB}Bob> <{SAME_AS}> <{MIRROR}Gone> .',
    ])
    assert [tuple(r)[:2] for r in kg.kb_mirror_linkage(spark, folder).collect()] == [("Ann", "A1")]
    assert rows(kg.sameas_agreement(spark, folder)) == [(2, 1, 1, 1)]


def test_restaurants_with_equal_values_share_a_cluster(spark):
    data = [("1", "Blue Door Cafe", "Oslo"), ("2", "blue door cafe", "Oslo"), ("3", "Red Fish", "Rome")]
    out = scratch_path(spark, "run")
    got = restaurants.restaurant_dedup(spark, save(spark, restaurants=(data, "id string, name string, city string")), out)
    assert rows(got) == rows(RunFolder(spark, "", out).read("assignment")) == [("1", "1"), ("2", "1"), ("3", "3")]
    assert rows(RunFolder(spark, "", out).read("report")) == [(3, 2)]


def test_links_are_counted_as_if_listed(spark):
    rnd = random.Random(5)
    kinds = [sorted(rnd.sample("abcdefgh", rnd.randint(2, 5))) for _ in range(12)]
    data = [(f"e{i:03}", kinds[min(rnd.randrange(20), 11)]) for i in range(120)]  # the last set has many copies
    reps, members = simjoin.collapse_identical(spark.createDataFrame(data, "entity string, tokens array<string>"))

    def near(a, b):
        return 1 - len(set(a) & set(b)) / len(set(a) | set(b)) < 0.4

    pairs = [(a, b) for (a, x), (b, y) in itertools.combinations(data, 2) if near(x, y)]
    links = simjoin.rep_self_links(reps, 0.4)
    assert simjoin.count_self_pairs(links, reps).first().n_links == len(pairs)
    want = {e: sum(e in p for p in pairs) for e, _ in data}
    got = {r.entity: r.n_matches for r in clusters.self_match_degree(links, reps, members).collect()}
    assert got == {e: n for e, n in want.items() if n}

    right = [(f"r{i}", kinds[i % 12]) for i in range(30)]
    other, other_members = simjoin.collapse_identical(spark.createDataFrame(right, "entity string, tokens array<string>"))
    cross = simjoin.rep_cross_links(reps, other, 0.4)
    for degree, own, others in ((clusters.cross_match_degree(cross, members, other), data, right),
                                (clusters.cross_match_degree(cross, other_members, reps, "rep2", "rep1"), right, data)):
        want = {e: sum(near(x, y) for _, y in others) for e, x in own}
        assert {r.entity: r.n_matches for r in degree.collect()} == {e: n for e, n in want.items() if n}


PAPERS = "id string, title string, year string"


def test_paper_linkage_writes_pairs_and_scores(spark):
    folder = save(
        spark,
        pubs_left=([("a", "graph joins at scale", "1999"), ("b", "query plans", "2001")], PAPERS),
        pubs_right=([("1", "Graph joins at scale", "1999"), ("2", "stream windows", "2005")], PAPERS),
        pub_truth=([("a", "1"), ("b", "2")], "left_id string, right_id string"),
    )
    run = pubs.linkage_run(spark, folder)
    assert rows(run.read("pairs")) == [("a", "1", 0.0)]
    assert rows(run.read("report")) == [(1, 2, 1, 1.0, 0.5, pytest.approx(2 / 3))]


def test_sources_with_one_header_share_a_cluster(spark):
    folder = save_csv(
        spark, True,
        restaurants=([("1", "Red Fish", "Rome")], "id string, name string, city string"),
        pubs_left=([("b", "x", "1"), ("a", "y", "2"), ("a", "y", "2")], PAPERS),
        pubs_right=([("1", "z", None)], PAPERS),
    )
    assert rows(pubs.source_schema_clustering(spark, folder)) == [
        ("pubs_left_a", "pubs_left", "pubs_left_a"), ("pubs_left_b", "pubs_left", "pubs_left_a"),
        ("pubs_right_1", "pubs_right", "pubs_left_a"), ("restaurants_1", "restaurants", "restaurants_1"),
    ]


def crm_exports(spark, **tables):
    schema = {n: ", ".join(f"{c} string" for c in cols) for n, cols in crm.CRM_COLUMNS.items()}
    return save_csv(spark, False, **{n: (tables.get(n, []), schema[n]) for n in crm.CRM_TABLES})


def test_load_validation_names_each_fault(spark):
    folder = crm_exports(
        spark,
        crm_offices=[("1", "Oslo", *[None] * 7)],
        crm_employees=[("10", "Lee", "Ann", "x1", "a@x.org", "1", None, "Lead"), ("11", "Ray", "Bo", "x2", "b@x.org", "9", "77", "Rep")],
        crm_customers=[("5", "Shop", *[None] * 9, "10", "12.5"), ("5", "Store", *[None] * 9, "99", "much")],
        crm_order_lines=[("7", "p", "0", "1.5", "1"), ("8", "p", "2", "1.5", "1"), ("8", "p", "2", "1.5", "1")],
    )
    out = scratch_path(spark, "run")
    assert rows(crm.crm_load_validate(spark, folder, out)) == [
        ("crm_customers", "bad_credit_limit", 1, "5"), ("crm_customers", "key_not_unique", 2, "5"),
        ("crm_customers", "unknown_sales_rep", 1, "5"), ("crm_employees", "unknown_manager", 1, "11"),
        ("crm_employees", "unknown_office", 1, "11"), ("crm_order_lines", "bad_quantity", 1, "7/1"),
        ("crm_order_lines", "repeated_row", 2, "8/1"),
    ]
    run = RunFolder(spark, "", out)
    assert run.read("crm_offices").columns == crm.CRM_COLUMNS["crm_offices"]
    assert '"creditLimit":"much"' in run.read("quarantine").filter("check_name = 'bad_credit_limit'").first().row


def test_office_codes_are_keys_and_nulls_violate_nothing(spark):
    def table_of(name, *data):
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in crm.CRM_COLUMNS[name]))

    tables = {
        "crm_offices": table_of("crm_offices", (" 1", "Rome", *[None] * 7), ("1", "Oslo", *[None] * 7), (None, "Bern", *[None] * 7), (None, "Kyiv", *[None] * 7)),
        "crm_employees": table_of("crm_employees", ("7", *[None] * 7)),
        "crm_customers": table_of("crm_customers", ("5", *[None] * 12)),
        "crm_order_lines": table_of("crm_order_lines", ("1", "p", None, None, "1"), ("1", "p", "0.5", "\t2.\t", "2"), ("1", "p", "x", "1,5", "3")),
    }
    found = crm.validation_violations(tables).select("table_name", "check_name", "key")
    assert rows(found) == [("crm_offices", "key_not_unique", "1")] * 2 + [
        ("crm_order_lines", "bad_price", "1/3"), ("crm_order_lines", "bad_quantity", "1/2"), ("crm_order_lines", "bad_quantity", "1/3")]


def test_rows_of_one_export_share_a_cluster(spark):
    folder = crm_exports(
        spark,
        crm_offices=[("2", "Rome", *[None] * 7), ("1", "Oslo", *[None] * 7)],
        crm_order_lines=[("7", "p", "1", "2", "1"), ("8", "q", "3", "4", "1"), ("8", "q", "3", "4", "1")],
    )
    assert rows(crm.crm_schema_clustering(spark, folder)) == [
        ("crm_offices_1", "crm_offices", "crm_offices_1"), ("crm_offices_2", "crm_offices", "crm_offices_1"),
        ("crm_order_lines_7", "crm_order_lines", "crm_order_lines_7"), ("crm_order_lines_8", "crm_order_lines", "crm_order_lines_7"),
    ]


def test_mirrors_are_linked_below_the_preset_distance(spark, tmp_path):
    kb, mirror = "http://kb.example.org/resource/A", "http://data.example.net/entity/A"
    words = {kb: "one two three four", mirror: "one five six"}  # 1 of 6 words in common: 0.83
    lines = [f'<{s}> <http://x.org/p> "{w}" .' for s, w in words.items()]
    for extra, want in (([], []), ([f'<{mirror}> <http://x.org/q> "TWO" .'], [("A", "A", 1 - 2 / 6)])):
        folder = f"{tmp_path}/{len(extra)}"
        spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines + extra)], "line_id long, source string, line string").write.parquet(f"{folder}/kg_lines.parquet")
        assert rows(kg.kb_mirror_linkage(spark, folder)) == want


def test_customers_entered_twice_share_a_cluster(spark):
    schema = ", ".join(f"{c} string" for c in crm.CRM_COLUMNS["crm_customers"])
    data = [(n, name, "Lee", "Ann", *[None] * 9) for n, name in (("1", "Nord Toys"), ("2", "NORD toys"), ("3", "Other Very Long Shop Name"))]
    assert rows(crm.customer_dedup(spark, save(spark, crm_customers=(data, schema)))) == [("1", "1"), ("2", "1"), ("3", "3")]
