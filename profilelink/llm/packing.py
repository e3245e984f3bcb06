"""Packing documents into training sequences by power-of-two decomposition.

Each document's token count is written in binary: full sequences first, then one
piece for each set bit of the rest, from long to short.  A piece is a sequence of
its own, so no sequence crosses documents and none needs padding; sequences of one
length form a bucket, from which a trainer draws batches of equal shape.

Null and empty texts become the end token alone.  Repeated rows are packed each on
their own, an empty table gives an empty result, and columns other than the id and
the text are not looked at, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.llm.tokenizing import encoder, tokenizer_path

PIECES_PER_BATCH = 20_000


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths that add up to ``n``: as many of ``longest`` as fit, then falling powers of two."""
    full, rest = divmod(n, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (id, start, length, doc_tokens, ids, sequence_id, offset).

    ``ids`` holds the piece's token ids as packed little-endian unsigned 32-bit
    integers, ``start`` counts the document's ids before it, and ``length`` is a
    power of two up to ``longest`` (itself one), the piece's bucket.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in batches:
            owner, start, length, total, ids = [], [], [], [], []

            def done() -> pa.RecordBatch:
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())], ["id", "start", "length", "doc_tokens", "ids"])
                for column in (owner, start, length, total, ids):
                    column.clear()
                return out

            for row, text in enumerate(batch.column(1)):
                packed = enc.encode(text.as_py()) + end
                at, n = 0, len(packed) // 4
                for size in binary_pieces(n, longest):
                    owner.append(row)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(packed[4 * at:4 * (at + size)])
                    at += size
                if len(owner) >= PIECES_PER_BATCH:
                    yield done()
            yield done()

    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")).withColumnRenamed("id", id_col))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with one folder per sequence length."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Sequences of at most 2,048 word-BPE ids for a table of documents, each document closed by id 1."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids instead of the ids."""
    pieces = pack_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
