"""Text expressions: local names, scrubbing, tokens, stop words, character dedupe."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from profilelink.functions import ENGLISH_STOP_WORDS, char_dedupe, local_name, remove_stop_words, scrub_row_text, scrub_value, tokenize


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first()["y"]


def test_stop_words_equal_spark_default_list(spark):
    assert len(ENGLISH_STOP_WORDS) == 181
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_local_name(spark):
    cases = {
        "http://a.org/x/Foo": "Foo",
        "http://a.org/x/Trailing_Slash/": "Trailing_Slash",
        "http://w3.org/1999/02/22-rdf-syntax-ns#type": "22-rdf-syntax-ns#type",
        "urn:no-slash": "urn:no-slash",
        "http://a.org/Portal:Index": "Portal:Index",
        "http://a.org/x/a,b (c)": "a,b (c)",
    }
    for iri, want in cases.items():
        assert one(spark, local_name, iri) == want


def test_scrub_value_strips_one_trailing_space_only(spark):
    assert one(spark, scrub_value, "a,b, ") == "a b "
    assert one(spark, scrub_value, "x,") == "x"
    assert one(spark, scrub_value, "line\n ") == "line\n"


def test_scrub_row_text_order(spark):
    assert one(spark, scrub_row_text, "A/B - C, D ") == "AB C  D"


def test_tokenize_splits_on_each_whitespace_char(spark):
    assert one(spark, tokenize, " a  b-c, D/e") == ["a", "b-c,", "d/e"]
    assert one(spark, tokenize, "x\ty\nz\rw\fv\x0bu") == ["x", "y", "z", "w", "v", "u"]
    assert one(spark, tokenize, None) == []


def test_remove_stop_words_case_insensitive(spark):
    df = spark.createDataFrame([(["The", "cat", "a", "of", "zzz"],)], "w array<string>")
    assert df.select(remove_stop_words("w").alias("y")).first()["y"] == ["cat", "zzz"]


def test_char_dedupe(spark):
    assert one(spark, char_dedupe, "occupation") == "ocupatin"
    assert one(spark, char_dedupe, "22-rdf-syntax-ns#type") == "2-rdfsyntax#pe"
    assert one(spark, char_dedupe, "ééa") == "éa"
