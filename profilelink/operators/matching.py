"""One-to-one matching: of scored pairs, keep the best ones so that nothing is matched twice.

The result is that of taking the pairs in order and keeping each whose two sides are both
still free.  It is found in rounds: a pair that comes first for both of its sides is kept
whatever happens elsewhere, and then all other pairs of these sides go.  A long chain of
pairs, each waiting for the one before, would need a round for every pair.  So after a few
rounds, what is left is cut into connected groups, and each group of bounded size is
matched in order by one task.  Larger groups go through more rounds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.operators.graph import connected_components
from profilelink.session import materialize

ROUNDS = 3
#: Pairs of a connected group that one task may match in order.
PAIRS_IN_TASK = 200_000


def _match_in_order(group: pa.Table) -> pa.Table:
    order = sorted(zip(*(group.column(c).to_pylist() for c in ("distance", "l", "r"))))
    used_l, used_r, kept = set(), set(), []
    for distance, left, right in order:
        if left not in used_l and right not in used_r:
            used_l.add(left)
            used_r.add(right)
            kept.append((left, right, distance))
    return pa.table({name: pa.array([k[i] for k in kept], group.schema.field(name).type) for i, name in enumerate(("l", "r", "distance"))})


def _without(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    return pairs.join(chosen.select("l"), "l", "left_anti").join(chosen.select("r"), "r", "left_anti")


def _small_groups(pairs: DataFrame) -> DataFrame:
    """The pairs whose connected group is small enough for one task, with the group's name."""
    edges = pairs.select(F.concat(F.lit("l"), "l").alias("src"), F.concat(F.lit("r"), "r").alias("dst"))
    groups = connected_components(edges, vertex_col="vertex", label_col="group")
    named = pairs.withColumn("vertex", F.concat(F.lit("l"), "l")).join(groups, "vertex").drop("vertex")
    small = named.groupBy("group").count().filter(F.col("count") <= PAIRS_IN_TASK).select("group")
    return named.join(small, "group")


def one_to_one(pairs: DataFrame, left: str = "left_id", right: str = "right_id", distance: str = "distance") -> DataFrame:
    """(left, right, distance) pairs of string ids such that each id is in one pair at most.

    Pairs are taken by distance, then left id, then right id.  Repeated pairs count once.
    """
    rest = materialize(pairs.select(F.col(left).alias("l"), F.col(right).alias("r"), F.col(distance).alias("distance")), "pairs")
    found = rest.limit(0)
    n = 0
    while not rest.isEmpty():
        n += 1
        if n % (ROUNDS + 1):
            best = F.min(F.struct("distance", "l", "r")).alias("best")
            chosen = rest.groupBy("l").agg(best).select("best.*").intersect(rest.groupBy("r").agg(best).select("best.*"))
        else:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
            chosen = _small_groups(rest).groupBy("group").applyInArrow(_match_in_order, schema)
        chosen = materialize(chosen.select("l", "r", "distance"), "matches")
        found = found.unionByName(chosen)
        rest = materialize(_without(rest, chosen), "open-pairs")
    return found.select(F.col("l").alias(left), F.col("r").alias(right), F.col("distance").alias(distance))
