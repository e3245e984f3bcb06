"""Global numbering and running aggregates without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead the
rows are range-partitioned and sorted, each row gets its index inside its
partition, and a per-partition offset (one row per partition, so its size is
bounded by the partition count) is added back through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelink.session import materialize

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _with_partition_position(df: DataFrame, order: list[Column] | None) -> DataFrame:
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    return (
        df.withColumn("_mid", mid)
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PART_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _PART_BITS))
        .drop("_mid")
    )


def global_row_number(df: DataFrame, name: str, order: list[Column] | None = None, start: int = 1) -> DataFrame:
    """Add a dense number ``start, start+1, ...`` over ``order`` (any order when None).

    The order columns must make rows unique for the numbering to be deterministic.
    """
    pos = materialize(_with_partition_position(df, order), "numbered")
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = pos.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_pos") + F.lit(start)
    )
    return out.drop("_pid", "_pos", "_off")


def global_running_max(df: DataFrame, order: Column, value: str, name: str, exclusive: bool = True) -> DataFrame:
    """Running maximum of ``value`` over ``order`` (``exclusive``: rows strictly before only)."""
    pos = materialize(_with_partition_position(df, [order]), "numbered")
    frame_end = -1 if exclusive else 0
    within = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, frame_end)
    part_max = pos.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = part_max.select(
        "_pid",
        F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    out = (
        pos.withColumn("_local", F.max(value).over(within))
        .join(F.broadcast(before), "_pid")
        .withColumn(name, F.greatest(F.col("_local"), F.col("_prev")))
    )
    return out.drop("_pid", "_pos", "_local", "_prev")
