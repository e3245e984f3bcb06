"""Tokenized corpora as compressed files: canonical, length-limited Huffman codes in independent blocks.

A token folder holds two Parquet tables.  ``codebook`` has one row for each token id
that occurs, with its code length; canonical codes follow from the lengths.
``blocks`` holds runs of whole texts in ascending id order: the ids and token counts
of the texts, the coded tokens, and the bit offset of every 256th code.  From these
checkpoints a block is decoded by table lookup on many places at once, and any block
can be read without the others.

Null and empty texts consist of the end token.  Repeated rows are written each on
their own, in any order among equal ids; null ids come first.  An empty table gives
files without blocks, which read back as an empty table.  Columns other than the id
and the text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelink.llm.tokenizing import encoder, tokenizer_path
from profilelink.session import materialize, scratch_path

#: Longest code in bits, tokens between checkpoints, and tokens after which a block is closed.
LONGEST_CODE, CHECKPOINT, BLOCK_TOKENS = 20, 256, 1 << 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code lengths of least total size with none above ``longest``, by package-merge; every count is positive."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit into codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        weights = np.concatenate([leaves, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < n)
        merged = weights[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Code:
    """Canonical codes of the ids in a codebook: by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        self.ids, sizes = ids[order], lengths[order].astype(np.int64)
        self.width = int(sizes.max(initial=1))
        room = 1 << (self.width - sizes)  # places of each code in a table over the longest codes
        begin = np.cumsum(room) - room
        top = int(self.ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.int64)
        self.code[self.ids], self.length[self.ids] = begin >> (self.width - sizes), sizes
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[:room.sum()] = np.repeat(self.ids.astype(np.int64) << 6 | sizes, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Coded ids and the bit offset of every CHECKPOINT-th of them."""
        size = self.length[ids]
        end = np.cumsum(size)
        begin = end - size
        word, shift = begin >> 5, (64 - (begin & 31) - size).astype(np.uint64)
        placed = self.code[ids] << shift  # within the 64 bits from the word on
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        joined = np.bitwise_or.reduceat(placed, first)
        out = np.zeros(int(word[-1]) + 2, np.uint32)
        out[word[first]] = joined >> np.uint64(32)
        out[word[first] + 1] |= (joined & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return out.astype(">u4").tobytes(), begin[::CHECKPOINT]

    def decode(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; all stretches between checkpoints advance together."""
        words = np.concatenate([np.frombuffer(packed, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT, len(checkpoints)), np.uint32)
        last = len(pairs) - 1
        for step in range(CHECKPOINT):
            seen = pairs[np.minimum(at >> 5, last)] >> (64 - self.width - (at & 31)).astype(np.uint64)
            entry = self.table[(seen & np.uint64((1 << self.width) - 1)).astype(np.int64)]
            out[step] = entry >> 6
            at = at + (entry & 63)
        return out.T.reshape(-1)[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize whole texts, close each with ``end_id``, and write them to a new token folder."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        small = max(enc.library.get_vocab_size(), end_id + 1) <= 1 << 16
        for batch in batches:
            ids = [enc.encode(t.as_py()) + end for t in batch.column(1)]
            if small:
                ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([2 if small else 4] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                                             ["id", "width", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            _, places, data = batch.column(1).buffers()
            ends = np.frombuffer(places, "<i4")[batch.column(1).offset:]
            ids = np.frombuffer(data, np.uint8)[ends[0]:ends[batch.num_rows]].view(f"<u{batch.column(0)[0].as_py()}")
            seen = np.bincount(ids, minlength=len(total))
            seen[:len(total)] += total
            total = seen
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["token", "n"])

    tokens = materialize(rows.mapInArrow(tokenize, f"id {kind}, width int, ids binary"), "tokens")
    counts = tokens.select("width", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.orderBy("token").collect()  # one row for each entry of the vocabulary at most
    ids, sizes = np.array([r["token"] for r in found], np.int64), code_lengths(np.array([r["n"] for r in found], np.int64))
    book = [(int(i), int(s)) for i, s in zip(ids, sizes)]
    docs.sparkSession.createDataFrame(book, "token long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = Code(ids, sizes), TaskContext.get().partitionId()
        owners, texts, held, number = [], [], 0, 0

        def block() -> pa.RecordBatch:
            packed, checkpoints = code.encode(np.concatenate(texts))
            columns = [[part], [number], [held], [owners], [[len(t) for t in texts]], [packed], [checkpoints.tolist()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.list_(owner_type), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())))],
                ["part", "block", "n_tokens", "ids", "lengths", "packed", "checkpoints"])

        for batch in batches:
            owner_type = batch.schema.field(0).type
            for owner, text in zip(batch.column(0).to_pylist(), unpacked(batch, 1)):
                owners.append(owner)
                texts.append(text)
                held += len(text)
                if held >= BLOCK_TOKENS:
                    yield block()
                    owners, texts, held, number = [], [], 0, number + 1
        if texts:
            yield block()

    schema = f"part long, block long, n_tokens long, ids array<{kind}>, lengths array<long>, packed binary, checkpoints array<long>"
    tokens.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(compress, schema).write.parquet(f"{path}/blocks")


def unpacked(batch: pa.RecordBatch, at: int) -> Iterator[np.ndarray]:
    """Token ids of each row, from the columns width and ids that start at ``at``."""
    for width, ids in zip(batch.column(at).to_pylist(), batch.column(at + 1)):
        yield np.frombuffer(ids.as_buffer(), f"<u{width}").astype(np.int64)


def read_tokens(spark: SparkSession, path: str, id_name: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids) of every text in a token folder.

    ``start`` counts the tokens of all texts before it; ``ids`` are packed
    little-endian unsigned 32-bit integers.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()
    ids, sizes = np.array([r["token"] for r in book], np.int64), np.array([r["bits"] for r in book], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("before")).join(starts, "part")
    places = places.select("part", "block", (F.col("before") + F.col("part_start")).alias("start"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, sizes)
        for batch in batches:
            for start, n, owners, lengths, packed, checkpoints in zip(*(c for c in batch.columns)):
                size = np.array(lengths.as_py(), np.int64)
                tokens = code.decode(packed.as_py(), np.array(checkpoints.as_py(), np.int64), n.as_py()).astype("<u4").tobytes()
                end = np.cumsum(size)
                texts = [tokens[4 * i:4 * j] for i, j in zip((end - size).tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([owners.values, pa.array(start.as_py() + end - size), pa.array(size), pa.array(texts, pa.binary())],
                                                 ["id", "start", "n_tokens", "ids"])

    full = blocks.join(places, ["part", "block"]).select("start", "n_tokens", "ids", "lengths", "packed", "checkpoints")
    return full.mapInArrow(expand, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_name)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, as read back from the token folder just written."""
    path = scratch_path(spark, "token-files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
