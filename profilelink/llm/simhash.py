"""Near-duplicate documents by SimHash and an anchor-point covering.

The anchors are the code words of a covering code: two perfect binary Golay codes
(23 bits, radius 3) over the low 46 bits of the 64-bit fingerprint.  Two fingerprints
that differ in at most t bits have a point between them, at most half of t (rounded
up) from either.  Some anchor covers that point within the code's radius.  So it is
enough to copy every fingerprint to all anchors within the radius plus half the
threshold: each linked pair then meets at an anchor, where all 64 bits are compared.
No pair is missed, and none above the threshold is linked.

Equal fingerprints are compared once.  An anchor hands on links that span its groups
instead of all pairs.  Anchors with very many fingerprints are split into blocks,
every two of which meet in a task of their own.

Null and empty texts have no shingle and fingerprint 0, linked like any other.
Repeated rows share a fingerprint and thus a group.  An empty table gives an empty
result, and columns other than the id and the text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from profilelink.llm.linking import bounded_groups, spanning_links
from profilelink.operators.graph import connected_components
from profilelink.session import materialize

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
CODE_BITS, RADIUS = 23, 3
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, size: int, seed: int = 42) -> int:
    """SimHash over all word shingles of a whole text, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(size, len(words)) - 1:] - 1
    parts = map(joined.__getitem__, map(slice, starts[:len(last)].tolist(), last.tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(seed)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << (bit - 11), rest)
    return rest


def error_patterns(extra: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 0..``extra`` bits beyond the radius: patterns that lead from a word to the code, in order of
    the word's syndrome, and where each syndrome's patterns begin."""
    found = []
    for e in range(extra + 1):
        weights = range(RADIUS + 1) if e == 0 else [RADIUS + e]
        patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(CODE_BITS), w)], np.int64)
        of = _syndromes(patterns)
        order = np.argsort(of, kind="stable")
        found.append((patterns[order], np.searchsorted(of[order], np.arange(2049))))
    return found


def _reach(words: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, code word) for each code word that the table's patterns reach."""
    patterns, begin = table
    s = _syndromes(words)
    n = begin[s + 1] - begin[s]
    row = np.repeat(np.arange(len(words)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begin[s][row]
    return row, words[row] ^ patterns[place]


def anchors_within(prints: np.ndarray, extra: int, tables: list) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for all anchors within the covering radius plus ``extra`` bits of each fingerprint."""
    mask = (1 << CODE_BITS) - 1
    low, high = prints & mask, prints >> CODE_BITS & mask
    rows, anchors = [], []
    for e1 in range(extra + 1):
        row1, word1 = _reach(low, tables[e1])
        for e2 in range(extra + 1 - e1):
            at, word2 = _reach(high[row1], tables[e2])
            rows.append(row1[at])
            anchors.append(word1[at] | word2 << CODE_BITS)
    return np.concatenate(rows), np.concatenate(anchors)


def links_in_order(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between rows of equal group at most ``max_bits`` apart; equal groups stand together."""
    a, b, held = [], [], 0
    left = np.arange(len(group))
    for lag in range(1, len(group)):
        left = left[left + lag < len(group)]
        left = left[group[left] == group[left + lag]]
        if not len(left):
            break
        near = left[np.bitwise_count((prints[left] ^ prints[left + lag]).view(np.uint64)) <= max_bits]
        a.append(prints[near])
        b.append(prints[near + lag])
        held += len(near)
        if held > 2_000_000:
            x, y = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
    return spanning_links(np.concatenate(a), np.concatenate(b)) if held or a else (prints[:0], prints[:0])


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links that join every two of the distinct ``fp`` values at most ``max_bits`` apart."""
    extra = (max_bits + 1) // 2

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = error_patterns(extra)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 4096):
                row, anchor = anchors_within(values[i:i + 4096], extra, tables)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[i:i + 4096][row])], ["anchor", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def linked(part: np.ndarray) -> pa.RecordBatch:
            key = np.cumsum(np.concatenate([[0], (np.diff(part[:, :2], axis=0) != 0).any(axis=1)])) if len(part) else part[:, 0]
            a, b = links_in_order(key, part[:, 2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["src", "dst"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1))
            rows += batch.num_rows
            if rows >= 200_000:
                part = np.concatenate(held)
                whole = np.flatnonzero((part[:, :2] != part[-1, :2]).any(axis=1))
                end = whole[-1] + 1 if len(whole) else 0
                if end:
                    yield linked(part[:end])
                held, rows = [part[end:]], len(part) - end
        if held:
            yield linked(np.concatenate(held))

    copies = materialize(prints.select("fp").mapInArrow(replicate, "anchor long, fp long"), "anchors")
    return (bounded_groups(copies, ["anchor"], "fp").select("anchor", "meeting", "fp")
            .repartition("anchor", "meeting").sortWithinPartitions("anchor", "meeting")
            .mapInArrow(compare, "src long, dst long"))


def simhash_groups(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp, component_id) of every row: the signed fingerprint, and the least id reachable over links."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    kind = rows.schema["id"].dataType.simpleString()
    found = materialize(rows.mapInArrow(prints, f"id {kind}, fp long"), "fingerprints")
    distinct = materialize(found.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    group = connected_components(fingerprint_links(distinct, max_bits), vertex_col="fp", label_col="root")
    named = materialize(distinct.join(group, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")), "groups")
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return found.join(named.join(least, "root").select("fp", "component_id"), "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def simhashed(docs: DataFrame) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, fingerprints linked at 4 or fewer differing bits."""
    return simhash_groups(docs, shingle=4, max_bits=4)


def without_near_copies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of each group of near copies, with all its columns: that of the least id, null ids last.

    Every row is judged by its own text, also where rows share an id or have none.  Only
    then are the rows written with a number of their own first.
    """
    rows, key = docs, id_col
    if not docs.groupBy(id_col).count().filter(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        rows, key = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents"), "_row"
    name = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    groups = simhashed(rows.select(name.alias("doc_id"), "text"))
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id.key").alias(key))
    return rows.join(materialize(copies, "copies"), key, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = simhashed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
