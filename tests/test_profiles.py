"""Row and fact profile modes on small tables built here (nulls, commas, slashes, dashes)."""

from __future__ import annotations

from profilelink.operators import profiles


def table(spark):
    rows = [
        ("r1", "Café, Grill", "12 Main St/Ave", None, "x - y "),
        ("r1", "Café, Grill", "12 Main St/Ave", None, "x - y "),
        ("r2", None, "", "nullable", "z"),
    ]
    return spark.createDataFrame(rows, "id string, name string, addr string, city string, type string")


def test_row_values(spark):
    got = {r.entity: r.attributes for r in profiles.row_profiles(table(spark), "values").collect()}
    assert got == {"r1": "Café  Grill 12 Main StAve x y", "r2": " nullable z"}


def test_row_names_values(spark):
    got = {r.entity: r.attributes for r in profiles.row_profiles(table(spark), "names_values").collect()}
    assert got["r2"] == "name null addr  city nullable type z"


def test_row_scrub_removes_null_words(spark):
    got = {r.id: r.text for r in profiles.row_scrub_text(table(spark)).collect()}
    # The leading 'null' stays; ' null' is removed anywhere, also inside 'nullable'.
    assert got["r2"] == "null able z"
    assert got["r1"] == "Café  Grill 12 Main StAve x y"


def test_fact_modes(spark):
    facts = spark.createDataFrame(
        [("s", "22-rdf-syntax-ns#type", "Person"), ("s", "name", "Ann, B"), ("s", "occupation", "Ekka")],
        "s string, p string, o string",
    )
    got = {m: profiles.profiles_from_facts(facts, m).first()["attributes"] for m in profiles.FACT_MODES}
    assert got["objects"] == "Ann  B Ekka Person"
    assert got["filtered"] == "Person name Ann  B occupation Ekka"
    assert got["predicates_objects"] == "22-rdf-syntax-ns#type Person name Ann  B occupation Ekka"
    assert got["subject_objects"] == "s Ann  B Ekka Person"
    assert got["spo"] == "s 22-rdf-syntax-ns#type Person name Ann  B occupation Ekka"
    assert got["predicates"] == "22-rdf-syntax-ns#type name occupation"
    assert got["predicates_chars"] == "2-rdfsyntax#pe name ocupatin"
