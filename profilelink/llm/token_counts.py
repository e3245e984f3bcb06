"""Token counts of whole texts, without keeping or moving any token ids.

Texts reach Python in Arrow batches.  Each batch is regrouped into jobs of about
equal size in bytes, and each job is encoded together; so a few long texts do not pile
up in memory.  A text longer than one job is cut where the tokenizer cuts anyway, and
its parts are added up.

Null texts count as empty; empty texts have 0 tokens.  Repeated rows are counted
each on their own, an empty table gives an empty result, and columns other than
the id and the text are not looked at, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.llm.tokenizing import encoder, tokenizer_path

JOB_BYTES = 1 << 20


def safe_parts(text: str, size: int = JOB_BYTES) -> Iterator[str]:
    """Cut a long text before single spaces between two words, at least ``size`` characters apart."""
    start = 0
    while len(text) - start > size:
        at = text.find(" ", start + size)
        while at != -1 and (text[at - 1].isspace() or text[at + 1:at + 2].isspace() or at + 1 == len(text)):
            at = text.find(" ", at + 1)
        if at == -1:
            break
        yield text[start:at]
        start = at
    yield text[start:]


def jobs(texts: list[str | None], size: int = JOB_BYTES) -> Iterator[list[tuple[int, str]]]:
    """(row, part) lists of about ``size`` bytes each that cover all texts."""
    job, held = [], 0
    for row, text in enumerate(texts):
        for part in safe_parts(text or "", size):
            job.append((row, part))
            held += len(part.encode("utf-8"))
            if held >= size:
                yield job
                job, held = [], 0
    if job:
        yield job


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; ``tokenizer`` is the path of a tokenizers .json file."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n_tokens = [0] * len(texts)
            for job in jobs(texts, 1 << 62 if enc.cut == "whole" else JOB_BYTES):
                for (row, _), ids in zip(job, enc.encode_all([part for _, part in job])):
                    n_tokens[row] += len(ids) // 4
            n_bytes = [len(t.encode("utf-8")) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the word BPE, and whether a document exceeds 2,048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, tokenizer_path("word_bpe_49k.json")).withColumn("over_limit", F.col("n_tokens") > 2048)
