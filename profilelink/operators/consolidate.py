"""One record out of several: a vote per column within groups of records, and a merge of matched records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def voted_records(records: DataFrame, groups: DataFrame, id_col: str = "id", group_col: str = "cluster_id") -> DataFrame:
    """(id, ids, n_records, each column of ``records``): one row per group, named by its least id.

    Each column gets the value that most ids of the group have, the least one on a tie, null
    if all are null.  Columns are decided apart from each other.  ``groups`` holds (id,
    group); ids that it lacks are groups of their own.  Rows without an id are left out.
    """
    columns = [c for c in records.columns if c != id_col]
    known = groups.select(F.col(id_col).alias("member"), F.col(group_col).alias("known"))
    rows = records.filter(F.col(id_col).isNotNull()).withColumnRenamed(id_col, "member").join(known, "member", "left")
    cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    votes = rows.select(F.coalesce("known", "member").alias("group"), "member", F.explode(cells).alias("cell")).select("group", "member", "cell.*").distinct()
    counted = votes.filter("value is not null").groupBy("group", "place", "value").agg((-F.count("*")).alias("n"))
    winners = counted.groupBy("group").agg(*[
        F.min(F.when(F.col("place") == i, F.struct("n", "value")))["value"].alias(c) for i, c in enumerate(columns)
    ])
    members = votes.select("group", "member").distinct().groupBy("group").agg(F.array_sort(F.collect_list("member")).alias("ids"))
    return members.join(winners, "group", "left").select(
        F.col("ids")[0].alias(id_col), "ids", F.size("ids").cast("bigint").alias("n_records"), *columns
    )


def single_records(records: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id: the least of its rows, null cells first.  Rows without an id are left out."""
    others = [c for c in records.columns if c != id_col]
    return records.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(F.struct(*others)).alias("row")).select(id_col, "row.*")


def merged_records(left: DataFrame, right: DataFrame, matches: DataFrame, id_col: str = "id") -> DataFrame:
    """(left_id, right_id, distance, columns): every record of two tables once, matched ones as one row.

    Both tables have one row per id and the same columns.  Of a match, each column is that
    of the left record unless it is null.
    """
    columns = [c for c in left.columns if c != id_col]
    sides = {"left_id": left, "right_id": right}
    held = {side: df.select(F.col(id_col).alias(side), F.struct(*columns).alias(f"{side}_row")) for side, df in sides.items()}
    pairs = matches.join(held["left_id"], "left_id").join(held["right_id"], "right_id")
    parts = [pairs, *(rows.join(matches, side, "left_anti") for side, rows in held.items())]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("left_id", "right_id", "distance", *[F.coalesce(f"left_id_row.{c}", f"right_id_row.{c}").alias(c) for c in columns])
