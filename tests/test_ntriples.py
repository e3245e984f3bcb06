"""N-Triples parsing against hand-written expectations, including odd lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from profilelink.sources import ntriples

# Made-up lines for the test: valid terms of every kind, escapes, comments and broken lines.
LINES = [
    (1, '<http://a.org/s> <http://a.org/p> <http://a.org/o> .'),
    (2, '<http://a.org/s> <http://a.org/name> "plain" .'),
    (3, '<http://a.org/s> <http://a.org/label> "Hallo"@de .'),
    (4, '<http://a.org/s> <http://a.org/n> "42"^^<http://www.w3.org/2001/XMLSchema#integer> .'),
    (5, '_:b1 <http://a.org/p> _:b2 .'),
    (6, '<http://a.org/s> <http://a.org/q> "say \\"hi\\" \\\\ \\n\\t caf\\u00e9 \\U0001F600" .'),
    (7, '<http://a.org/s>\t<http://a.org/p> "tabbed"@en-GB .  '),
    (8, '<http://a.org/s> <http://a.org/p> <http://a.org/o> . # trailing comment'),
    (9, '# a comment line'),
    (10, '   '),
    (11, ''),
    (12, '<http://a.org/s> <http://a.org/p> <http://a.org/o>'),
    (13, '<not an iri> <http://a.org/p> "x" .'),
    (14, '<http://a.org/s> <http://a.org/p> "unclosed .'),
    (15, '<http://a.org/s> <http://a.org/p> "has @ and ^^ inside" .'),
    (16, '<http://a.org/Trailing/> <http://a.org/p> "x" .'),
    (1, '<http://a.org/s> <http://a.org/p> <http://a.org/o> .'),
]


def parse(spark):
    df = spark.createDataFrame(LINES, "line_id long, line string").withColumn("source", F.lit("t.nt"))
    return ntriples.parse_lines(df)


def test_status_of_each_line(spark):
    st = {r["line_id"]: r["status"] for r in parse(spark).select("line_id", "status").collect()}
    assert [st[i] for i in range(1, 17)] == (
        ["valid"] * 8 + ["skipped"] * 3 + ["malformed"] * 3 + ["valid"] * 2
    )


def test_terms(spark):
    rows = {r["line_id"]: r for r in ntriples.valid_triples(parse(spark)).collect()}
    assert (rows[1]["object"], rows[1]["object_kind"]) == ("http://a.org/o", "iri")
    assert (rows[2]["object"], rows[2]["lang"], rows[2]["datatype"]) == ("plain", None, None)
    assert (rows[3]["object"], rows[3]["lang"]) == ("Hallo", "de")
    assert rows[4]["datatype"] == "http://www.w3.org/2001/XMLSchema#integer"
    assert (rows[5]["subject"], rows[5]["object"], rows[5]["object_kind"]) == ("_:b1", "_:b2", "blank")
    assert rows[6]["object"] == 'say "hi" \\ \n\t café \U0001F600'
    assert (rows[7]["object"], rows[7]["lang"]) == ("tabbed", "en-GB")
    assert rows[8]["object"] == "http://a.org/o"
    assert rows[15]["object"] == "has @ and ^^ inside" and rows[15]["lang"] is None
    assert rows[16]["subject"] == "http://a.org/Trailing/"


def test_repeats_are_kept_and_quarantine_has_reasons(spark):
    p = parse(spark)
    assert ntriples.valid_triples(p).filter("line_id = 1").count() == 2
    q = {r["line_id"]: r["reason"] for r in ntriples.quarantine(p).collect()}
    assert set(q) == {12, 13, 14}
    assert all(q.values())


def test_long_literal_parses(spark):
    text = "w " * 100000
    df = spark.createDataFrame([(1, f'<http://a.org/s> <http://a.org/p> "{text}" .')], "line_id long, line string")
    row = ntriples.valid_triples(ntriples.parse_lines(df)).first()
    assert row["object"] == text
