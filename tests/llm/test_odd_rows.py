"""Every corpus operator gives a defined result on odd rows and on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profilelink.llm import (
    decontamination, embedding_links, language_id, packing, personal_data, recurrent_lm, simhash, suffix_dedup, token_counts, token_files,
)
from profilelink.llm.tokenizing import tokenizer_path
from profilelink.session import scratch_path
from tests.llm.tables import odd_documents


def stored(docs):
    path = scratch_path(docs.sparkSession, "odd-tokens")
    token_files.write_tokens(docs, path, tokenizer_path("byte_bpe_50k.json"), 2)
    return token_files.read_tokens(docs.sparkSession, path)


OPERATORS = {
    "packing": packing.pack_corpus,
    "repeats": suffix_dedup.remove_repeats,
    "scores": lambda docs: recurrent_lm.score_texts(docs, F.col("doc_id") != 3),
    "languages": language_id.identified,
    "files": stored,
    "counts": lambda docs: token_counts.token_counts(docs, tokenizer_path("word_bpe_49k.json")),
    "personal data": lambda docs: personal_data.find_personal_data(docs, personal_data.learn_from(docs)),
    "simhash": simhash.simhashed,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](docs).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3, 5, 6, 7, 8, None}
    if name != "packing":
        assert len(found) == 9
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_decontamination_of_odd_rows(spark):
    docs = odd_documents(spark)
    items = docs.select(F.col("doc_id").alias("item_id"), "text", F.lit(1).alias("place"))
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, items).collect()}
    assert {(3, 3), (5, 5), (8, 8)} <= found and not {d for d, _ in found} & {None, 1, 2, 6, 7}
    assert decontamination.contaminated(docs.limit(0), items).collect() == []
    assert decontamination.contaminated(docs, items.limit(0)).collect() == []


def test_embeddings_with_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 1), (7, [1.0, 2.0], None),
            (8, [1.0, 2.0], 1), (8, [1.0, 2.0], 1), (9, [2.0, 4.0], 1), (10, [1.0, 2.0, 3.0], 1), (None, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, cell string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.embedding_groups(table).collect()}
    assert found == {None: (0, None), 8: (1, 8), 9: (1, 8), **{i: (0, i) for i in (1, 2, 3, 4, 5, 6, 7, 10)}}
    assert embedding_links.embedding_groups(table.limit(0)).collect() == []


def test_pipeline_stages_on_odd_rows_and_empty_tables(spark, tmp_path):
    odd_documents(spark).select(F.col("doc_id").alias("item_id"), "text").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        names = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == names
        docs.collect()
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
