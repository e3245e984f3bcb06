"""The tree of shared beginnings of conversations, and what caching them would save.

Each turn gets a fixed-width id, a 128-bit digest of its role and text as a big-endian
number, so a conversation is a key of bytes and texts are never moved.  Equal
conversations are counted first.  The distinct keys are cut into ranges of bounded size,
and each task puts one range into an adaptive radix tree.  Bytes at which a whole turn
ends give the nodes; branches within an id give none.

Neighbouring ranges share the beginnings that their border keys have in common.  Only
such nodes are handed on in parts and added up; all others are complete in their range.

Null roles and texts count as empty.  Turns are ordered by number, null first, equal ones
by role and then by the id.  Repeated rows are turns of their own.  Turns without a
conversation id take no part.  Conversations without turns are known only from
``conv_ids`` and end at the root.  Without any conversation there is no node.  Columns
other than the four are not looked at.  The ids of one conversation's turns must fit in
memory, 24 bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelink.llm.radix_tree import RadixTree
from profilelink.session import materialize

ID_BYTES = 16
#: Turns of distinct conversations that one tree holds, about.
TURNS_PER_TREE = 200_000
#: Conversation ids are joined to texts in blocks of so many numbers.
IDS_PER_TEXT = 256
NO_IDS = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "path string, shared string, shared_parent string")


def turn_sequences(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, path): each conversation's turns in order as (id, words), and a digest of the sequence."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turn = F.struct("turn", role.alias("role"), F.unhex(F.substring(digest, 1, 2 * ID_BYTES)).alias("id"), words.alias("words"))
    rows = conversations.filter("conv_id is not null").select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.filter("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words")))
    path = F.sha2(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""), 256)
    return ordered.select("conv_id", turns.alias("turns"), path.alias("path"))


def key_ranges(sequences: DataFrame) -> DataFrame:
    """Distinct sequences in ranges of the key: (range, turns, path, n, first, before, after).

    ``before`` and ``after`` are the numbers of turns that the range's ends share with the
    neighbouring ranges; -1 where there is no neighbour.
    """
    distinct = materialize(sequences.groupBy("path").agg(
        F.first("turns").alias("turns"), F.count("*").alias("n"), F.min("conv_id").alias("first")), "sequences")
    n_turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    parts = distinct.repartitionByRange(n_turns // TURNS_PER_TREE + 1, "turns").withColumn("range", F.spark_partition_id())
    ranged = materialize(parts, "key-ranges")
    ends = ranged.groupBy("range").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    order = Window.orderBy("range")  # one row per range

    def shared(last: Column, next_first: Column) -> Column:
        differs = F.array_position(F.zip_with(last, next_first, lambda a, b: a.eqNullSafe(b)), F.lit(False))
        return F.when(last.isNull() | next_first.isNull(), -1).when(differs == 0, F.size(last)).otherwise(differs - 1).cast("long")

    borders = ends.select("range", shared(F.lag("high").over(order), F.col("low")).alias("before"),
                          shared(F.col("high"), F.lead("low").over(order)).alias("after"))
    return ranged.join(borders, "range")


def prefix_digests(key: bytes, depth: int) -> list[str]:
    """A digest for each of the first 0 to ``depth`` turns of a key; none below depth 0."""
    state, found = hashlib.sha256(), []
    for end in range(depth + 1):
        state.update(key[(end - 1) * ID_BYTES:end * ID_BYTES] if end else b"")
        found.append(state.copy().hexdigest())
    return found


def range_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one range.  Those that neighbours share carry a digest and only this range's part of the numbers."""
    turns = rows.column("turns").combine_chunks()
    flat = turns.flatten()
    data, words = b"".join(flat.field("id").to_pylist()), flat.field("words").to_pylist()
    ends = np.cumsum([len(t) for t in turns]).tolist()
    starts = [0, *ends[:-1]]
    keys = [data[start * ID_BYTES:end * ID_BYTES] for start, end in zip(starts, ends)]
    copies, first, paths = (rows.column(c).to_pylist() for c in ("n", "first", "path"))
    before, after = prefix_digests(min(keys), rows.column("before")[0].as_py()), prefix_digests(max(keys), rows.column("after")[0].as_py())

    tree = RadixTree()
    for row, key in enumerate(keys):
        tree.insert(key, row)
    found = tree.nodes()

    count = len(found)
    low, high, last_child = [False] * count, [False] * count, [-1] * count  # on the way to the first and to the last key
    low[0] = high[0] = True
    for place, (_, _, parent) in enumerate(found[1:], 1):
        low[place] = low[parent] and last_child[parent] < 0 and found[parent][0].value is None
        last_child[parent] = place
    for place, child in enumerate(last_child):
        if child >= 0:
            high[child] = high[place]

    members, leaves, saved, sample = [0] * count, [0] * count, [0] * count, [0] * count
    least: list[int | None] = [None] * count
    tops: list[list[int]] = [[] for _ in range(count)]  # nodes below, whose parent is still to come
    out, begun = [], []
    for place in range(count - 1, -1, -1):
        node, end, parent = found[place]
        if node.value is not None:
            sample[place] = node.value
            members[place] += copies[node.value]
            least[place] = min(first[node.value], first[node.value] if least[place] is None else least[place])
        aligned = range(end // ID_BYTES, (end - len(node.label)) // ID_BYTES, -1) if place else [0]
        for depth in aligned:
            from_before, goes_on = low[place] and depth < len(before), high[place] and depth < len(after)
            shared = before[depth] if from_before else after[depth] if goes_on else None
            if not tops[place]:
                leaves[place] = int(not goes_on)
            if depth:
                saved[place] += (members[place] - (not from_before)) * words[starts[sample[place]] + depth - 1]
            for child in tops[place]:
                out[child][2], out[child][9] = least[place], shared
            path = paths[node.value] if node.value is not None and depth * ID_BYTES == end else None
            out.append([least[place], depth, None, members[place], sum(begun[c] for c in tops[place]), leaves[place], saved[place], path, shared, None])
            begun.append(not from_before)
            tops[place] = [len(out) - 1]
        if place:
            members[parent] += members[place]
            leaves[parent] += leaves[place]
            saved[parent] += saved[place]
            sample[parent] = sample[place]
            least[parent] = least[place] if least[parent] is None else min(least[parent], least[place])
            tops[parent].extend(tops[place])
    kinds = [pa.int64()] * 7 + [pa.string()] * 3
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], [c.split()[0] for c in NODE.split(", ")])


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """All nodes of the tree of the sequences' beginnings.

    ``conv_id`` is the least member and with ``depth`` names the node; ``path`` is that of
    the conversations that end there, null if none does.
    """
    found = materialize(key_ranges(sequences).groupBy("range").applyInArrow(range_nodes, NODE), "nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "path"]
    parts = found.filter("shared is not null")
    joined = materialize(parts.groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in SUMS],
        F.max("path").alias("path"), F.max("shared_parent").alias("shared_parent")), "shared-nodes")
    parents = joined.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = found.filter("shared is null and shared_parent is not null").drop("parent_conv_id", "shared").unionByName(
        joined.filter("shared_parent is not null").drop("shared"))
    top = joined.filter("shared_parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    alone = found.filter("shared is null and shared_parent is null")
    return alone.select(columns).unionByName(below_shared.join(parents, "shared_parent").select(columns)).unionByName(top.select(columns))


def ending_digests(sequences: DataFrame) -> DataFrame:
    """(path, ends_sha256): SHA-256 of the ascending, comma-joined ids of the conversations with equal turns.

    Ids are joined in blocks first, so that the task of a very frequent sequence reads few rows and keeps none.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for path, rows in groupby(zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()), lambda row: row[0]):
                for _, ids in rows:
                    if path == current:
                        state.update(b"," + ids.encode())
                        continue
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = path, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["path", "ends_sha256"])

    block = F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    texts = sequences.groupBy("path", block).agg(ids.alias("ids"))
    return texts.repartition("path").sortWithinPartitions("path", "block").select("path", "ids").mapInArrow(digest, "path string, ends_sha256 string")


def conversation_prefixes(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of shared beginnings, with what a cache would save below it and who ends there."""
    sequences = materialize(turn_sequences(conversations, conv_ids), "turn-sequences")
    nodes = materialize(prefix_nodes(sequences), "prefix-nodes")
    ended = nodes.filter("path is not null").join(ending_digests(sequences), "path")
    passed = nodes.filter("path is null").withColumn("ends_sha256", F.lit(NO_IDS))
    return ended.unionByName(passed).select("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")
