"""Readers and writers: exact round trips on small tables built here, odd rows included."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors

from profilelink.operators import clusters
from profilelink.session import scratch_path
from profilelink.sources import tables

# Made-up triples for the test: escapes, a language tag, a datatype, a blank node and a repeat.
TRIPLES = [
    ("http://x.org/A", "http://x.org/name", 'Ann "the" \\ first\nline', "literal", "en", None),
    ("http://x.org/A", "http://x.org/knows", "http://x.org/B", "iri", None, None),
    ("_:b1", "http://x.org/age", "42", "literal", None, "http://www.w3.org/2001/XMLSchema#integer"),
    ("http://x.org/B", "http://x.org/note", "tab\there", "literal", None, None),
    ("http://x.org/B", "http://x.org/note", "tab\there", "literal", None, None),
]
TRIPLE_SCHEMA = "subject string, predicate string, object string, object_kind string, lang string, datatype string"


def test_csv_with_and_without_header(spark):
    base = scratch_path(spark, "csv")
    # Made-up rows for the test: a quoted comma, an empty field and a repeated row.
    rows = [("1", "Blue, Inc.", "x"), ("2", None, "y"), ("2", None, "y")]
    df = spark.createDataFrame(rows, "id string, name string, code string")
    df.write.option("header", True).csv(f"{base}/with")
    df.write.option("header", False).csv(f"{base}/without")
    with_header = tables.read_table(spark, f"{base}/with")
    positional = tables.read_table(spark, f"{base}/without", header=False, names=["id", "name", "code"])
    assert with_header.columns == positional.columns == ["id", "name", "code"]
    assert sorted(tuple(r) for r in with_header.collect()) == sorted(rows)
    assert sorted(tuple(r) for r in positional.collect()) == sorted(rows)


def test_mapping_drops_malformed_rows(spark):
    path = scratch_path(spark, "mapping")
    text = ["left_id,right_id", "a,1", "b,2,extra", "c,3"]
    spark.createDataFrame([(t,) for t in text], "value string").coalesce(1).write.text(path)
    got = sorted(tuple(r) for r in tables.read_mapping(spark, path).collect())
    assert got == [("a", "1"), ("c", "3")]


def test_kmeans_save_and_load_predict_the_same(spark):
    pts = [(str(i), Vectors.dense([float(i % 2) * 10 + i * 0.01, float(i % 3)])) for i in range(20)]
    df = spark.createDataFrame(pts, ["entity", "features"])
    model, assigned = clusters.kmeans(df)
    path = scratch_path(spark, "kmeans-model")
    clusters.save_kmeans(model, path)
    loaded = clusters.load_kmeans(path)
    again = loaded.transform(df).select("entity", "cluster")
    assert sorted((r.entity, r.cluster) for r in assigned.collect()) == sorted(
        (r.entity, int(r.cluster)) for r in again.collect()
    )
