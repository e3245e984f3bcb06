"""Corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from profilelink.llm import (
    decontamination, embedding_links, language_id, linking, packing, personal_data, recurrent_lm, simhash, suffix_dedup, token_counts, token_files,
)
from profilelink.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.tables import documents, prose

TEXTS = ["a  b", "a   b ", " x\n y", "\n\n a", "a\nb c.\n", "it's,'s 'S!, x.", "İ ΑΣ Σ", " <|endoftext|>  b <|ENDOFTEXT|>", "x \x1c y", "  ", "\t", "é ́a",
         "12 345,6 $5", "a 　 b", "a\x01b \x01 c", *(prose(i, 80) for i in range(5))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_the_library(name):
    encoder = TextEncoder(tokenizer_path(name))
    for text in TEXTS * 2:
        want = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


def test_packing_covers_each_id_once(spark):
    docs = documents(spark, [prose(i, 40 * i + 1) for i in range(60)])
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = packing.pack_corpus(docs).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for row in docs.collect():
        mine = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = b"".join(p["ids"] for p in mine)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(row["text"], add_special_tokens=False).ids + [1]
        assert all(p["length"].bit_count() == 1 and p["length"] <= 2048 and len(p["ids"]) == 4 * p["length"] for p in mine)


def test_token_counts_of_long_texts(spark):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = [prose(1, 300_000), prose(2, 5)]
    found = token_counts.token_counts(documents(spark, texts), tokenizer_path("word_bpe_49k.json")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def without_repeats(texts: list[str], span: int) -> list[tuple[int, str]]:
    seen, out = set(), []
    for text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            if data[i:i + span] in seen:
                gone[i:i + span] = b"\1" * span
            seen.add(data[i:i + span])
        out.append((sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("rows", [400_000, 50])
def test_repeated_passages(spark, monkeypatch, rows):
    monkeypatch.setattr(suffix_dedup, "RANGE_ROWS", rows)  # many ranges, so that passages span them
    shared = prose(99, 40)
    texts = [prose(i, 50) + (shared if i % 2 else shared[i:-i or None]) + prose(1000 + i, 30) for i in range(80)] + ["ab" * 300, "ab" * 90, prose(3, 50)]
    found = suffix_dedup.remove_repeats(documents(spark, texts)).orderBy("doc_id").select("n_removed", F.sha2("kept", 256)).collect()
    assert [tuple(r) for r in found] == without_repeats(texts, 100)


def test_rows_that_share_an_id_or_have_none_are_texts_of_their_own(spark):
    one, two = prose(1, 60), prose(2, 60)
    rows = [(None, one), (None, two), (7, one), (7, two), (7, "x" * 5000), (8, one), (9, prose(3, 60)), (10, "x" * 5000)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["kept"] for r in found if r["kept"]), key=len)
    assert len(found) == len(rows) and [r["doc_id"] for r in found].count(7) == 3
    assert sorted(kept) == sorted([one.encode(), two.encode(), prose(3, 60).encode(), b"x"])  # repeats itself from the second byte on
    assert {r["doc_id"]: r["n_removed"] for r in found if r["doc_id"] in (8, 9, 10)} == {8: len(one), 9: 0, 10: 5000}


def test_multikey_quicksort():
    random = np.random.default_rng(0)
    rows = np.zeros(60_000, suffix_dedup.SUFFIX)
    for name, top in (("first", 3), ("second", 4), ("doc", 50), ("at", 1000)):
        rows[name] = random.integers(0, top, len(rows))
    got = suffix_dedup.multikey_quicksort(rows)
    want = rows[np.lexsort([rows[k] for k in ("at", "doc", "second", "first")])]
    assert all((got[k] == want[k]).all() for k in ("first", "second", "doc", "at"))


def test_changed_questions_are_caught(spark):
    items = spark.createDataFrame([(1, "If Alice has 12 apples and gives Bob 5 apples, how many apples does Alice keep after 3 km of walking?")], "item_id long, text string")
    same = "Now. If Carol has 7 apples and gives Dan 2 apples, how many apples does Carol keep after 9 km of walking? Yes"
    texts = [same, same.replace("does Carol", "does Eve"), prose(1, 200)]
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 1)] and found[0]["n_changed"] > 3


QUESTION = "The red kettle on the stove holds enough water for twelve small cups of tea when it is full"


def found_pairs(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(documents(spark, texts), table).collect()}


def test_copies_in_other_letter_case_are_caught(spark):
    item = "Then the old Clerk of Works said that Every Second stone from Dover was cut by The Same mason in spring"
    assert found_pairs(spark, [f"so {item.upper()} ok", f"so {item.lower()} ok", prose(1, 200)], [item]) == {(0, 0), (1, 0)}


def test_copies_with_an_inconsistent_slot_are_caught(spark):
    near = f"{QUESTION}. The lid is blue and made of thin steel. The handle is black."
    apples = "If Alice buys 2 apples for each of her 2 friends and then eats some pears, how many fruits are left over for Alice?"
    texts = [near.replace("The handle", "This handle"), apples.replace("2 apples", "3 apples").replace("2 friends", "5 friends").replace("Alice", "Carol")]
    assert found_pairs(spark, texts, [near, apples]) == {(0, 0), (1, 1)}


def test_lists_of_numbers_are_no_copies(spark):
    item = "add the numbers " + " ".join(map(str, range(3, 17, 2))) + " and " + " ".join(map(str, range(17, 33, 2))) + " to get the answer"
    other = "the scores of all games were " + " ".join(map(str, range(1, 8))) + " and " + " ".join(map(str, range(8, 16))) + " in that order"
    assert found_pairs(spark, [other, "so: " + item.replace("17", "18")], [item]) == {(1, 0)}


def test_copies_with_added_and_missing_words_are_caught(spark):
    words = prose(5, 37).split()
    added = " ".join(w + (" indeed" if i % 11 == 10 else "") for i, w in enumerate(words))
    missing = " ".join(w for i, w in enumerate(words) if i % 11 != 10)
    apart = " ".join(words[:12]) + " " + prose(6, 60) + " " + " ".join(words[20:32])  # two short quotations far from each other
    assert found_pairs(spark, [added, missing, apart], [" ".join(words)]) == {(0, 0), (1, 0)}


def test_short_items_are_caught(spark):
    items = ["What is the longest river that flows through the town?", "Who built the first lighthouse?", "Why"]
    texts = [f"they asked {items[0]} and left", f"they asked {items[1]} and left", "Why they asked who built the lighthouse"]
    assert found_pairs(spark, texts, items) == {(0, 0), (1, 1)}


def test_numbers_and_names_of_other_lengths_are_caught(spark):
    item = "A farm near Bath sells 900 eggs and 4 geese to a shop that pays Tom in full"
    text = "A farm near New York City sells 1,200 eggs and 3.5 geese to a shop that pays J. K. Miller in full"
    assert found_pairs(spark, [text], [item]) == {(0, 0)}


def test_model_scores(spark):
    texts = [prose(i, 60, "de" if i % 3 else "en") + f" rare{i}" for i in range(400)]
    found = recurrent_lm.score_texts(documents(spark, texts), F.col("doc_id") % 10 != 0).collect()
    words = [t.encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for i, t in enumerate(words) if i % 10 for w in t)
    total = sum(counts.values())
    for r in found:
        mine = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(w in counts for w in mine), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in mine)
        assert r["base_score"] == pytest.approx(base, rel=1e-6)
    held_out = [r for r in found if r["doc_id"] % 10 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_rare_words_of_repeated_rows_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "COUNTED_WORDS", 20)  # so that even few words are looked up by join
    texts = [prose(i, 40) + f" rare{i}" for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[5]), (None, texts[6])]
    found = recurrent_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert len(found) == len(rows) and all(r["n_known"] == r["n_tokens"] == 42 for r in found)


def test_network_gradient():
    vocabulary = recurrent_lm.Vocabulary([(b"w%d" % i, 100 - i) for i in range(50)] + [(b"", 9)], {3: (5, 10)})
    network = recurrent_lm.Network(vocabulary)
    random = np.random.default_rng(1)
    seen, true = random.integers(0, 50, (6, 4)), random.integers(0, 50, (6, 4))
    keep, state = np.ones((6, 4), np.float32), np.zeros((4, recurrent_lm.STATE), np.float32)
    keep[3, 1] = 0

    def loss() -> float:
        states, _ = network.forward(seen, keep, state)
        return -float(network.predict(states.reshape(-1, recurrent_lm.STATE), true.reshape(-1))[0].sum(dtype=np.float64))

    flat = np.zeros_like(network.flat)
    states, saved = network.forward(seen, keep, state)
    _, d_states = network.predict(states.reshape(-1, recurrent_lm.STATE), true.reshape(-1), network.views(flat))
    network.backward(d_states.reshape(states.shape), saved, network.views(flat))
    for i in np.argsort(-np.abs(flat))[::40][:25]:
        old = network.flat[i]
        network.flat[i] = old + 0.01
        up = loss()
        network.flat[i] = old - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(flat[i], rel=0.05, abs=0.02)
        network.flat[i] = old


def test_held_out_languages(spark):
    docs = documents(spark, [prose(i, 40) for i in range(80)]).unionByName(
        documents(spark, [prose(i, 40, "de") for i in range(80)], "de").withColumn("doc_id", F.col("doc_id") + 80))
    found = language_id.identified(docs).filter(language_id.held_out()).join(docs, "doc_id").collect()
    assert found and sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)


def test_token_files_round_trip(spark, tmp_path):
    texts = [prose(i, 7 * i) for i in range(120)]
    token_files.write_tokens(documents(spark, texts).repartition(5), f"{tmp_path}/t", tokenizer_path("byte_bpe_50k.json"), 2)
    library, start = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 0
    for r, text in zip(token_files.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect(), texts):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_length_limited_codes():
    counts = np.array([int(1.5 ** i) + 1 for i in range(50)])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths.max() == 12 and sum(2.0 ** -lengths.astype(float)) == 1
    code, ids = token_files.Code(np.arange(50) * 7, lengths), np.random.default_rng(0).integers(0, 50, 5000) * 7
    assert (code.decode(*code.encode(ids), 5000) == ids).all()


def test_embedding_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 20))
    vectors = [c + random.standard_normal(20) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.15, 0.15, 0.2, 0.3)]
    rows = [(i, v.tolist(), i % 16 // 8) for i, v in enumerate(vectors)]
    found = embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    assert linked.any() and {r["vec_id"]: r["n_links"] for r in found.collect()} == dict(enumerate(linked.sum(axis=1).tolist()))


def test_patterns_of_personal_data():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    random = np.random.default_rng(3)
    for _ in range(4000):
        text, want = "".join(random.choice(list("a.@-+1230 (5)é%"), random.integers(0, 40))), []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                        "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}
                if good[kind]:
                    want.append((m.start(), m.end(), kind))
        assert sorted(personal_data.pattern_spans(text)) == sorted(want)


def test_model_adds_and_masks_personal_data():
    # Made-up contact data.
    texts = [f"{prose(i, 8)} +1 ({200 + i}) 555-{1000 + 7 * i} {prose(i + 50, 8)} 10.0.{i}.7 version {i}.2 a{i}@mail.example.org" for i in range(40)]
    weights = personal_data.learn(texts)
    assert personal_data.masked("call (301) 555-0147 now, 12 of 300", weights) == "call <phone> now, 12 of 300"
    assert personal_data.masked("write to x.y@example.org", weights) == "write to <email>"
    numbers = [f"{201 + i} 555-{1000 + 37 * i}" for i in range(200)]
    assert personal_data.masked("; ".join(numbers), weights) == "; ".join(["<phone>"] * 200)


def plain_fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 5)  # so that crowded anchors are split
    base = prose(7, 400).split()
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 8)] + [prose(i, 50) for i in range(50)] + ["", "one"]
    prints = [plain_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = simhash.simhashed(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["fp"] % (1 << 64) for r in found] == prints
    assert [r["component_id"] for r in found] == group
