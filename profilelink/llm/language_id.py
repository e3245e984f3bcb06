"""Language identification by compression.

Per language, a bounded sample of labelled texts becomes a raw-content zstandard
dictionary.  A text is encoded with every dictionary, in blocks so that each block
leans on the dictionary rather than on the text before it, and the language with
the smallest total wins.  When the two smallest totals are nearly equal, the
prediction is flagged as rejected.

Only letters count: case, digits and punctuation are folded away first.  A text
that is null or has no letter is ``und`` with score 0 and is rejected, as is every
text when no language was learned.  Ties go to the language that has
more training texts.  Rows with a null language teach nothing.  Repeated rows are predicted each on
their own, and columns other than those named are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bounds of the training sample: languages, texts of each, and characters of each text.
LANGUAGES, SAMPLE_TEXTS, SAMPLE_CHARS = 200, 150, 1000
BLOCK, LEVEL, STRONG_LEVEL = 2048, 3, 19
#: Two totals this many bytes apart are measured again with the strongest compression.
CLOSE_BYTES = 6
#: A smaller lead over the next language, as a share of its encoding, is no decision.
LEAST_MARGIN = 0.002

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def folded(text: str | None) -> str:
    """Lower-case words parted by single spaces; empty if the text has no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower())
    return words if any(map(str.isalpha, words)) else ""


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, most frequent first, from at most SAMPLE_TEXTS texts of at most LANGUAGES languages."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(id_col).cast("string").alias("id"),
                           F.substring(F.col(text_col), 1, SAMPLE_CHARS).alias("text")).dropna()
    known = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()]
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    sample = rows.withColumn("n", F.row_number().over(drawn)).filter(F.col("n") <= SAMPLE_TEXTS).filter(F.col("lang").isin(known))
    content: dict[str, list[str]] = {}
    for r in sorted(sample.collect(), key=lambda r: (r["lang"], r["n"])):
        content.setdefault(r["lang"], []).append(folded(r["text"]))
    return {k: " ".join(content[k]).encode("utf-8") for k in known if any(content.get(k, ()))}


class Dictionaries:
    """Compressors of all languages at one level."""

    def __init__(self, content: dict[str, bytes], level: int):
        self.by_language = {}
        for lang in content:
            raw = zstandard.ZstdCompressionDict(content[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            self.by_language[lang] = zstandard.ZstdCompressor(
                level=level, dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)

    def sizes(self, text: bytes) -> list[tuple[int, str]]:
        """(bytes, language) from the smallest on, equal ones in order of the content; every byte of the text is encoded."""
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
        sizes = [(sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.by_language.items()]
        return sorted(sizes, key=lambda s: s[0])


class Identifier:
    """Predicts languages one text at a time."""

    def __init__(self, content: dict[str, bytes], least_margin: float):
        self.content, self.least_margin = content, least_margin
        self.quick, self.strong = Dictionaries(content, LEVEL), None

    def __call__(self, value: str | None) -> tuple[str, float, bool]:
        """(language, margin, rejected) of a whole text."""
        text = folded(value).encode("utf-8")
        if not text or not self.content:
            return "und", 0.0, True
        order = self.quick.sizes(text)
        if len(order) == 1:
            return order[0][1], 1.0, False
        if order[1][0] - order[0][0] < CLOSE_BYTES:
            self.strong = self.strong or Dictionaries(self.content, STRONG_LEVEL)
            order = self.strong.sizes(text)
        margin = 1 - order[0][0] / order[1][0]
        return order[0][1], margin, margin < self.least_margin


def identify(docs: DataFrame, content: dict[str, bytes], least_margin: float = LEAST_MARGIN,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, margin, rejected) of every row.

    ``margin`` is the share by which the smallest encoding undercuts the next one;
    below ``least_margin`` the row is rejected, though its best guess stays.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(content, least_margin)
        for batch in batches:
            found = [identifier(t.as_py()) for t in batch.column(1)]
            langs, margins, rejected = zip(*found) if found else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(margins, pa.float64()), pa.array(rejected, pa.bool_())],
                ["id", "lang_pred", "margin", "rejected"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, margin double, rejected boolean").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, content: dict[str, bytes], least_margin: float = LEAST_MARGIN, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose language is not rejected."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(content, least_margin)
        for batch in batches:
            yield batch.filter(pa.array([not identifier(t.as_py())[2] for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def identified(docs: DataFrame) -> DataFrame:
    """Predictions for a table of documents, learned from its labelled rows outside the held-out quarter."""
    return identify(docs, learn_languages(docs.filter(~held_out())))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a confidence from 0 to 1 that rises with the margin."""
    found = identified(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred",
                        (1 - F.exp(-25 * F.col("margin"))).alias("score"), "margin", "rejected")
