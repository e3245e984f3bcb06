"""Small tables for the corpus operators.  All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "id string, doc_id long, text string, lang string, source string, n_chars long, fp string, start string"
WORDS = {
    "en": "the of and to in is was that for with harbour winter letter stone river garden engine market silver window".split(),
    "de": "der die und das ist nicht mit von ein hafen winter brief stein fluss garten motor markt silber fenster".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(words)).capitalize() + "."


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "en") -> DataFrame:
    """Texts under ids from 0, with extra columns whose names operators might use inside."""
    rows = [("x", i, t, lang, "s", None, "f", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and empty texts, a repeated row, a null id, a long text, and one without white space."""
    rows = [(None, 1, None, None, None, None, None, None), (None, 2, "", "en", None, 0, None, None), ("a", 3, prose(1, 60), "en", "s", 1, "f", "b"),
            ("a", 3, prose(1, 60), "en", "s", 1, "f", "b"), ("b", None, prose(2, 60), None, "s", 1, "f", "b"), ("c", 5, prose(3, 30_000), "en", "s", 1, "f", "b"),
            ("d", 6, "x" * 50_000, "en", "s", 1, "f", "b"), ("e", 7, " \n\t ", "de", "s", 1, "f", "b"), ("f", 8, prose(4, 60, "de"), "de", "s", 1, "f", "b")]
    return spark.createDataFrame(rows, SCHEMA)
