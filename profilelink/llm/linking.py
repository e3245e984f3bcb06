"""Helpers for comparing the rows of a key with each other: bounded groups, and links that span them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.session import materialize

#: A key with more rows than this is split into blocks of about this size.
BLOCK_ROWS = 20_000


def bounded_groups(rows: DataFrame, keys: list[str], member: str) -> DataFrame:
    """The rows with a column ``meeting`` such that groups of equal keys and meeting are of bounded size.

    Every two rows of equal keys are together in at least one group.  A crowded key's
    rows are dealt to blocks by ``member``, and each two blocks form a group.
    """
    crowded = materialize(rows.groupBy(*keys).count().filter(F.col("count") > BLOCK_ROWS), "crowded-keys")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), blocks - 1),
                          lambda other: (F.least(own, other) * blocks + F.greatest(own, other)).cast("long"))
    split = rows.join(crowded, keys).select(*rows.columns, F.explode(meeting).alias("meeting"))
    return rows.join(crowded, keys, "left_anti").select(*rows.columns, F.lit(0).cast("long").alias("meeting")).unionByName(split)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as ``a[i] - b[i]`` do, at most one per value.

    Each value other than the least of its connected group is linked to that least value.
    """
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], least)
        np.minimum.at(new, label[y], least)
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]
