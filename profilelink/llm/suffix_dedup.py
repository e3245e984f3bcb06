"""Removing passages that already occurred earlier in the corpus, byte for byte.

Every byte covered by a string of ``span`` bytes that also starts earlier (in a
smaller id, or further left in the same text) is removed.  This is the sorted-suffix
method, with fewer suffixes than bytes:

1. In each string of ``span`` bytes, the 32 bytes with the least hash mark a suffix.
   Neighbouring strings share it; together they form a block.  The suffix's leading
   tokens are the hash of those 32 bytes and that of its block's bytes.  Equal strings
   always mark the same suffix, so only suffixes with an equal first token can match.
2. Splitters from a sample cut the sorted order into ranges of bounded size, by tokens
   and then by place in the corpus, so that a passage found everywhere spans several.
   Each range is sorted by multikey quicksort and neighbours are compared.  The last
   suffix of a range is then compared with the first of the next.
3. A block equal to an earlier one is removed whole.  Where blocks agree in the first
   token only, as at both ends of a repeated passage, all their strings go through
   the same sort once more, one suffix each.

Strings are judged on the input, not on what is left, and never cross texts.  Null
and short texts keep all their bytes.  Rows without an id of their own, null or shared,
are documents too; they count as earlier than all others, in any order.  Other columns
are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from profilelink.session import materialize

#: Bytes hashed for a suffix's first token.
TOKEN_BYTES = 32
#: Suffixes in a range, and samples for each range that the splitters are drawn from.
RANGE_ROWS, SAMPLES = 200_000, 100
#: One in 64 texts is drawn for the samples, and every one of more bytes than this.
LONG_TEXT = 1 << 20
#: Suffixes that a task gathers, and bytes of text that it returns, before it hands them on.
HELD_ROWS, HELD_BYTES = 200_000, 16_000_000
#: Arrays of this many rows or fewer are sorted at once.
SMALL_SORT = 1 << 14

SUFFIX = np.dtype([("first", "<u8"), ("second", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("n", "<i4")])
#: Columns that are packed as they are; the others as differences.
PLAIN = ("first", "second", "n")
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_FACTORS = [np.uint64(x | 1) for x in np.random.default_rng(8).integers(0, 1 << 64, 8, dtype=np.uint64)]


def token_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the TOKEN_BYTES bytes from each place on."""
    h, width = _BYTE_CODES[text], 1
    for factor in _FACTORS[:TOKEN_BYTES.bit_length() - 1]:
        h = h[:-width] * factor + h[width:]
        width *= 2
    h ^= h >> np.uint64(32)
    h *= _FACTORS[-1]
    return h ^ h >> np.uint64(29)


def blocks(text: bytes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, first string's start, number of strings) of each block of strings that mark one suffix."""
    if len(text) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = token_hashes(np.frombuffer(text, np.uint8))
    least = h >> np.uint64(32) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    width, places = 1, span - TOKEN_BYTES + 1
    while 2 * width <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < places:
        least = np.minimum(least[:len(least) - (places - width)], least[places - width:])
    marked = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], marked[1:] != marked[:-1]]))
    return h[marked[starts]], starts, np.diff(np.append(starts, len(marked)))


def block_suffixes(doc: int, text: bytes, span: int) -> np.ndarray:
    """One SUFFIX row for each block of a text."""
    token, start, n = blocks(text, span)
    out = np.empty(len(token), SUFFIX)
    out["first"], out["doc"], out["at"], out["n"] = token, doc, start, n
    parts = map(text.__getitem__, map(slice, start.tolist(), (start + n + span - 1).tolist()))
    out["second"] = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(token))
    return out


def string_suffixes(doc: int, text: bytes, span: int, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One SUFFIX row for every string of the blocks that start at ``at`` and hold ``n`` strings.

    The tokens are 96 bits of the string's hash, enough to tell some 10^13 strings apart.
    """
    starts = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
    out = np.empty(len(starts), SUFFIX)
    digests = b"".join([xxh3_128_digest(text[i:i + span]) for i in starts.tolist()])
    out["first"], out["second"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    out["second"] &= np.uint64(0xFFFFFFFF)
    out["doc"], out["at"], out["n"] = doc, starts, 1
    return out


def multikey_quicksort(rows: np.ndarray, keys: tuple[str, ...] = ("first", "second", "doc", "at")) -> np.ndarray:
    """Sort rows by several keys: split three ways by one key, and go on to the next key among equals."""
    done, left = [], [(rows, 0)]
    while left:
        part, depth = left.pop()
        if len(part) <= SMALL_SORT or depth == len(keys) - 1:
            done.append(part[np.lexsort([part[k] for k in reversed(keys[depth:])])])
            continue
        key = part[keys[depth]]
        pivot = np.sort(key[::len(key) // 64])[32]
        left += [(part[key > pivot], depth), (part[key == pivot], depth + 1), (part[key < pivot], depth)]
    return np.concatenate(done) if done else rows


def range_of(rows: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The range of each row: how many splitters are at or before it in the order of tokens and place in the corpus."""
    place = np.searchsorted(splitters["first"], rows["first"], "left")
    tied = np.flatnonzero(np.searchsorted(splitters["first"], rows["first"], "right") > place)
    for token in np.unique(rows["first"][tied]):
        mine = tied[rows["first"][tied] == token]
        second, doc, at = (rows[k][mine] for k in ("second", "doc", "at"))
        for s in splitters[splitters["first"] == token]:
            later = (doc > s["doc"]) | (doc == s["doc"]) & (at >= s["at"])
            place[mine] += (second > s["second"]) | (second == s["second"]) & later
    return place


def _by_range(rows: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """Rows packed into one binary value for each range."""
    place = range_of(rows, splitters)
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    cuts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(rows) else np.zeros(0, np.int64)
    packed = [pack(part) for part in np.split(rows, cuts[1:])] if len(rows) else []
    return pa.RecordBatch.from_arrays([pa.array(place[cuts], pa.int64()), pa.array(packed, pa.binary())], ["range", "rows"])


def pack(rows: np.ndarray) -> bytes:
    """Column after column, places as steps from row to row, and equal bytes of a number together, which compresses well."""
    columns = [rows[k] if k in PLAIN else np.diff(rows[k], prepend=rows[k].dtype.type(0)) for k in SUFFIX.names]
    return b"".join([np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns])


def unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // SUFFIX.itemsize
    rows, at = np.empty(n, SUFFIX), 0
    for k in SUFFIX.names:
        width = SUFFIX[k].itemsize
        column = np.frombuffer(packed, np.uint8, n * width, at).reshape(width, n).T.copy().view(SUFFIX[k])[:, 0]
        rows[k] = column if k in PLAIN else np.cumsum(column, dtype=column.dtype)
        at += n * width
    return rows


def compare_neighbours(place: int, packed: list[bytes]) -> pd.DataFrame:
    """Repeated blocks (kind 0), blocks to look at string by string (1), and the range's first and last row (2, 3)."""
    rows = multikey_quicksort(np.concatenate([unpack(p) for p in packed]))
    token = np.concatenate([[True], rows["first"][1:] != rows["first"][:-1]])
    new = token | np.concatenate([[True], rows["second"][1:] != rows["second"][:-1]])
    first = rows[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    repeated = (first["doc"] != rows["doc"]) | (first["at"] != rows["at"])
    of = np.cumsum(token) - 1
    mixed = (np.bincount(of, new) > 1)[of]
    mixed |= (rows["first"] == rows["first"][0]) | (rows["first"] == rows["first"][-1])  # may go on in the next range
    picked = np.concatenate([np.flatnonzero(repeated), np.flatnonzero(new & mixed), [0, len(rows) - 1]])
    kind = np.repeat([0, 1, 2, 3], [repeated.sum(), (new & mixed).sum(), 1, 1])
    out = {k: rows[k][picked].astype(np.int64) for k in SUFFIX.names}
    for token_name in ("first", "second"):
        out[token_name][kind < 2] = 0  # only needed at the ends
    return pd.DataFrame({"range": place, "kind": kind, **out})


FOUND = "range long, kind long, first long, second long, doc long, at long, n long"


def sort_and_compare(packed: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(repeated, mixed) blocks of all ranges, compared across their boundaries too."""
    def one_range(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(compare_neighbours(key[0].as_py(), table.column("rows").to_pylist()), preserve_index=False)

    found = materialize(packed.groupBy("range").applyInArrow(one_range, FOUND), name)
    repeated = found.filter("kind = 0")
    edges = found.filter("kind > 1").orderBy("range", "kind").collect()  # two rows for each range
    over = [b for a, b in zip(edges[1::2], edges[2::2])
            if (a["first"], a["second"]) == (b["first"], b["second"]) and (a["doc"], a["at"]) != (b["doc"], b["at"])]
    if over:
        repeated = repeated.unionByName(found.sparkSession.createDataFrame(over, found.schema))
    return repeated.select("doc", "at", "n"), found.filter("kind = 1").select("doc", "at", "n")


def splitters_from(samples: list[bytes], ranges: int) -> np.ndarray:
    """``ranges`` - 1 rows that cut the sorted samples into equal parts."""
    rows = multikey_quicksort(np.concatenate([np.zeros(0, SUFFIX), *map(unpack, samples)]))
    return rows[np.arange(1, ranges) * len(rows) // ranges] if len(rows) else rows


def _text_suffixes(span: int, splitters: np.ndarray | None, thin: int = 1):
    """Suffixes of (doc, text, at, n) batches; without block lists, all blocks are taken."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            rows = np.concatenate(held)
            if splitters is None:
                return pa.RecordBatch.from_arrays([pa.array([pack(rows[::thin])], pa.binary())], ["rows"])
            return _by_range(rows, splitters)

        held, n = [], 0
        for batch in batches:
            listed = batch.num_columns > 2
            for i, doc in enumerate(batch.column(0).to_pylist()):
                text = (batch.column(1)[i].as_py() or "").encode("utf-8")
                if listed:
                    held.append(string_suffixes(doc, text, span, *(np.array(batch.column(c)[i].as_py(), np.int64) for c in (2, 3))))
                else:
                    held.append(block_suffixes(doc, text, span))
                n += len(held[-1])
                if n >= HELD_ROWS:
                    yield done()
                    held, n = [], 0
        if held:
            yield done()

    return run


def repeated_strings(texts: DataFrame, span: int) -> DataFrame:
    """(doc, at, n): from ``at`` on, ``n`` strings of ``span`` bytes that all occurred earlier."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-2 * size // (span - TOKEN_BYTES + 2) // RANGE_ROWS))
    drawn = F.pmod(F.xxhash64("doc"), F.lit(64)) == 0
    sample = texts.filter(drawn | (F.octet_length("text") > LONG_TEXT))
    thin = max(1, size // 64 * 2 // (span - TOKEN_BYTES + 2) // (ranges * SAMPLES))
    splitters = splitters_from([r["rows"] for r in sample.mapInArrow(_text_suffixes(span, None, thin), "rows binary").collect()], ranges)
    whole, mixed = sort_and_compare(texts.mapInArrow(_text_suffixes(span, splitters), "range long, rows binary"), "blocks")

    strings = mixed.agg(F.sum("n")).first()[0] or 0
    lists = materialize(mixed.groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("b")).select("doc", "b.at", "b.n"), "mixed")
    near = texts.join(lists, "doc").select("doc", "text", "at", "n")
    ranges = max(1, -(-strings // RANGE_ROWS))
    part = lists.filter(drawn | (F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n) > LONG_TEXT))
    thin = max(1, strings // 64 // (ranges * SAMPLES))
    sample = texts.join(part, "doc").select("doc", "text", "at", "n")
    splitters = splitters_from([r["rows"] for r in sample.mapInArrow(_text_suffixes(span, None, thin), "rows binary").collect()], ranges)
    single, _ = sort_and_compare(near.mapInArrow(_text_suffixes(span, splitters), "range long, rows binary"), "strings")
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, span: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` holds the bytes that are left."""
    if span < 2 * TOKEN_BYTES:
        raise ValueError(f"span must be at least {2 * TOKEN_BYTES} bytes")
    texts = distinctly_numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    found = repeated_strings(texts.select("doc", "text"), span).groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("b"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        kinds = [pa.int64()] * 4 + [pa.binary()]
        for batch in batches:
            out, held = [], 0
            for i in range(batch.num_rows):
                text = (batch.column(1)[i].as_py() or "").encode("utf-8")
                removed, spans, kept = without_strings(text, batch.column(2)[i].as_py(), batch.column(3)[i].as_py(), span)
                out.append((batch.column(0)[i].as_py(), len(text), removed, spans, kept))
                held += len(kept)
                if held > HELD_BYTES or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names)
                    out, held = [], 0

    joined = texts.join(found, "doc", "left").select("id", "text", "b.at", "b.n")
    out = joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)


def distinctly_numbered(rows: DataFrame) -> DataFrame:
    """(id, text) rows with a number ``doc`` of their own: the id, or a lower number where it is null or shared."""
    shared = materialize(rows.groupBy("id").count().filter("count > 1 or id is null").select("id"), "shared-ids")
    if shared.isEmpty():
        return rows.withColumn("doc", F.col("id"))
    is_shared = F.col("id").eqNullSafe(F.col("s"))
    shared = shared.withColumnRenamed("id", "s")
    numbered = F.monotonically_increasing_id() - F.lit((1 << 63) - 1)
    own = materialize(rows.join(shared, is_shared, "left_semi").withColumn("doc", numbered), "rows-of-shared-ids")
    return rows.join(shared, is_shared, "left_anti").withColumn("doc", F.col("id")).unionByName(own)


def without_strings(text: bytes, at: list[int] | None, n: list[int] | None, span: int) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, the rest) after taking out ``n`` strings from each place ``at`` on."""
    if not at:
        return 0, 0, text
    starts, ends = np.array(at), np.array(at) + np.array(n) + span - 1
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
