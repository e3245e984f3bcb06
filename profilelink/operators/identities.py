"""Facts of things that go by several IRIs: merging their descriptions, and finding where these disagree.

``groups`` is a table (iri, group_id) of the IRIs declared the same, one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilelink.sources.ntriples import TRIPLE_COLUMNS

OBJECT = ["object", "object_kind", "lang", "datatype"]


def _named_by_group(facts: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """The facts with the IRIs in ``column`` replaced by their group's."""
    names = groups.select(F.col("iri").alias(column), "group_id")
    joined = facts.join(names, column, "left")
    return joined.select(*[F.coalesce("group_id", column).alias(column) if c == column else F.col(c) for c in facts.columns])


def with_group_objects(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """The facts with object IRIs replaced by their group's.  Literals and blank nodes don't go through the join."""
    is_iri = F.col("object_kind") == "iri"
    return _named_by_group(facts.filter(is_iri), "object", groups).unionByName(facts.filter(~is_iri))


def merged_facts(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct facts with all IRIs of a group replaced by its id, and n_subjects, how many subjects state each."""
    stated = with_group_objects(facts.withColumn("stated_by", F.col("subject")), groups)
    merged = _named_by_group(stated, "subject", groups)
    return merged.groupBy(*TRIPLE_COLUMNS).agg(F.count_distinct("stated_by").alias("n_subjects"))


def single_valued(facts: DataFrame, one_in: int = 100) -> DataFrame:
    """(predicate, lang): properties of which at most one in ``one_in`` subjects has several objects."""
    per_subject = facts.groupBy("predicate", "lang", "subject").agg(F.count("*").alias("n"))
    shares = per_subject.groupBy("predicate", "lang").agg(F.count("*").alias("n"), F.count_if(F.col("n") > 1).alias("several"))
    return shares.filter(F.col("several") * one_in <= F.col("n")).select("predicate", "lang")


def conflicting_facts(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """(group_id, predicate, object, subjects): the values on which a group's IRIs disagree.

    Only properties that take one value count.  ``facts`` are distinct and have IRIs as subjects.
    """
    same_objects = with_group_objects(facts, groups).distinct()
    one_value = single_valued(same_objects).select(F.col("predicate").alias("p"), F.col("lang").alias("l"))
    members = same_objects.join(groups.withColumnRenamed("iri", "subject"), "subject")
    values = members.groupBy("group_id", "predicate", *OBJECT).agg(F.array_sort(F.collect_set("subject")).alias("subjects"))
    n_values = F.count("*").over(Window.partitionBy("group_id", "predicate", "lang"))
    several = values.withColumn("n", n_values).filter("n > 1")
    kept = several.join(one_value, (F.col("predicate") == F.col("p")) & F.col("lang").eqNullSafe(F.col("l")), "left_semi")
    return kept.select("group_id", "predicate", "lang", "object", "object_kind", "datatype", "subjects")
