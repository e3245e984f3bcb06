"""From raw documents to training sequences, in five stages.

Each stage reads what its predecessor kept and returns a table with the columns of
``documents``; the last returns packed token sequences.  ``run`` writes every stage's
result as Parquet below the session's checkpoint folder before the next one starts,
so a lost executor costs one stage's tasks and never the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.llm.decontamination import contaminated
from profilelink.llm.language_id import held_out, keep_identified, learn_languages
from profilelink.llm.packing import pack_corpus
from profilelink.llm.personal_data import learn_from, mask_personal_data
from profilelink.llm.simhash import without_near_copies
from profilelink.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without words."""
    return keep_identified(docs, learn_languages(docs.filter(~held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least id."""
    return without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, its numbers and names changed or not."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(materialize(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the character counts up to date."""
    return mask_personal_data(docs, learn_from(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
