"""The corpus jobs over a folder, and what each stage of the pipeline keeps.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from profilelink.llm import (
    decontamination, embedding_links, language_id, packing, personal_data, recurrent_lm, simhash, suffix_dedup, token_counts, token_files,
)
from profilelink.llm.tokenizing import tokenizer_path
from tests.llm.tables import documents, prose

ITEM = prose(900, 40)
TEXTS = [None, "", *(prose(i, 60, "en" if i % 2 else "de") for i in range(2, 60)), prose(3, 60), prose(61, 30) + " " + ITEM,
         prose(62, 60) + " Write to ann.lee@example.org or +1 202 555 0143 now", prose(63, 2500)]
COPY, LEAK, PERSONAL, LONG = 60, 61, 62, 63


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    lang = F.when(F.length("text") > 0, F.when((F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 60), "de").otherwise("en"))
    documents(spark, TEXTS).withColumn("lang", lang).write.parquet(f"{path}/documents.parquet")
    documents(spark, [ITEM]).select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(0, [1.0, 0.0], 1), (1, [2.0, 0.01], 1), (2, [1.0, 0.02], 1), (3, [1.0, 0.0], 2), (4, [0.0, 1.0], 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def ids_of(name: str, end: list[int]) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(tokenizer_path(name))
    return {i: np.array(library.encode(t or "", add_special_tokens=False).ids + end, "<u4") for i, t in enumerate(TEXTS)}


def test_packed_documents(spark, folder):
    want, seen, room = ids_of("word_bpe_49k.json", [1]), {}, {}
    for p in packing.packed_documents(spark, folder).collect():
        piece = want[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        assert p["ids_crc32"] == crc32(piece.tobytes()) and p["doc_tokens"] == len(want[p["doc_id"]])
        seen.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
        room.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts, total in [(seen[i], len(ids)) for i, ids in want.items()] + [(parts, None) for parts in room.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total is not None else end <= 2048


def test_stored_and_counted_tokens(spark, folder):
    want, start = ids_of("byte_bpe_50k.json", [2]), 0
    stored = by_id(token_files.stored_documents(spark, folder))
    for i, ids in want.items():
        assert (stored[i]["start"], stored[i]["n_tokens"], stored[i]["ids_crc32"]) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    counted = by_id(token_counts.document_token_counts(spark, folder))
    for i, ids in ids_of("word_bpe_49k.json", []).items():
        assert (counted[i]["n_tokens"], counted[i]["over_limit"]) == (len(ids), len(ids) > 2048)
        assert counted[i]["n_bytes"] == len((TEXTS[i] or "").encode())


def test_languages_and_scores_hold_out_the_right_rows(spark, folder):
    found = by_id(language_id.document_languages(spark, folder))
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert found[0]["lang_pred"] == found[1]["lang_pred"] == "und"
    right = [r["lang_pred"] == ("de" if i % 2 == 0 and i < 60 else "en") for i, r in found.items() if r["held_out"] and i > 1]
    assert sum(right) >= 0.9 * len(right)
    scored = by_id(recurrent_lm.scored_documents(spark, folder))
    assert all(r["held_out"] == (crc32(str(i).encode()) % 10 == 0) and r["n_tokens"] == len((TEXTS[i] or "").split()) + 1 for i, r in scored.items())


def test_repeats_near_copies_and_benchmarks(spark, folder):
    rest = by_id(suffix_dedup.documents_without_repeats(spark, folder))
    assert rest[COPY]["n_removed"] == rest[COPY]["n_bytes"] == len(TEXTS[COPY]) and rest[COPY]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rest[5]["kept_sha256"] == hashlib.sha256(TEXTS[5].encode()).hexdigest()
    groups = by_id(simhash.document_groups(spark, folder))
    assert (groups[0]["fingerprint"], groups[1]["component_id"], groups[COPY]["component_id"]) == ("0" * 16, 0, 3)
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(spark, folder).collect()] == [(LEAK, 0)]


def test_personal_data_and_embeddings(spark, folder):
    found = by_id(personal_data.document_personal_data(spark, folder))
    email, phone = TEXTS[PERSONAL].index("ann.lee"), TEXTS[PERSONAL].index("+1 202")
    spans = f"email:{email}:{email + 19},phone:{phone}:{phone + 15}"
    assert found[PERSONAL]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest() and set(spans.split(",")) <= set(found[PERSONAL]["spans"].split(","))
    assert (found[5]["n_email"], found[5]["n_phone"], found[5]["base_sha256"]) == (0, 0, hashlib.sha256(b"").hexdigest())
    linked = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_links.linked_embeddings(spark, folder).collect()}
    assert linked == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False), 3: (0, 3, True), 4: (0, 4, True)}


def test_pipeline_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = {"language": {0, 1}, "near_copies": {COPY}, "benchmarks": {LEAK}, "personal_data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = set(by_id(docs))
        docs = stage(spark, docs, folder)
        assert before - set(by_id(docs)) == dropped[name], name
    text = by_id(docs)[PERSONAL]["text"]
    assert "ann.lee" not in text and "555" not in text and text.startswith(TEXTS[PERSONAL][:100])
    assert by_id(docs)[5]["text"] == TEXTS[5]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()} == set(by_id(docs))


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two = prose(1, 80), prose(2, 80)
    rows = [(7, one), (7, one), (7, two), (8, two), (None, one), (None, prose(3, 80)), (9, prose(4, 80))]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(7, one), (7, two), (None, prose(3, 80)), (9, prose(4, 80))]))
