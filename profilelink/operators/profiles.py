"""Entity profiles: one text per subject (from facts) or per row (from tables).

Fact modes build a subject's text from its clean facts; values are scrubbed
(',' to space, one trailing space removed), sorted bytewise and joined by one
space, so the result does not depend on input order.  Row modes build one
text per table row from its cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelink.functions.text import char_dedupe, local_name, scrub_row_text, scrub_value

# Predicates whose object alone represents the fact in the 'filtered' mode.
FILTERED_MODE_PREDICATES = (
    "22-rdf-syntax-ns#type",
    "rdf-schema#subClassOf",
    "rdf-schema#label",
    "prov#wasDerivedFrom",
    "owl#disjointWith",
    "rdf-schema#domain",
    "rdf-schema#range",
    "rdf-schema#subPropertyOf",
    "owl#equivalentClass",
)

FACT_MODES = (
    "objects",
    "filtered",
    "predicates_objects",
    "subject_objects",
    "spo",
    "predicates",
    "predicates_chars",
)


def _raw_value(mode: str) -> Column:
    p, o = F.col("p"), F.col("o")
    if mode in ("objects", "subject_objects"):
        return o
    if mode == "filtered":
        return F.when(p.isin(*FILTERED_MODE_PREDICATES), o).otherwise(F.concat(p, F.lit(" "), o))
    if mode in ("predicates_objects", "spo"):
        return F.concat(p, F.lit(" "), o)
    if mode in ("predicates", "predicates_chars"):
        return p
    raise ValueError(f"unknown profile mode {mode!r}; expected one of {FACT_MODES}")


def fact_values(facts: DataFrame, mode: str = "objects", entity_col: str = "s") -> DataFrame:
    """One scrubbed value per fact (repeats kept): (entity, value)."""
    value = scrub_value(_raw_value(mode))
    if mode == "predicates_chars":
        value = char_dedupe(value)
    return facts.select(F.col(entity_col).alias("entity"), value.alias("value"))


def profiles_from_values(values: DataFrame, prefix_entity: bool = False) -> DataFrame:
    """(entity, value) rows to (entity, attributes): values sorted bytewise, joined by one space."""
    prof = values.groupBy("entity").agg(F.array_join(F.array_sort(F.collect_list("value")), " ").alias("attributes"))
    if prefix_entity:
        prof = prof.select("entity", F.concat_ws(" ", "entity", "attributes").alias("attributes"))
    return prof


def profiles_from_facts(facts: DataFrame, mode: str = "objects", entity_col: str = "s") -> DataFrame:
    """Subject profiles in one of the fact modes (see ``FACT_MODES``)."""
    prefix = mode in ("subject_objects", "spo")
    return profiles_from_values(fact_values(facts, mode, entity_col), prefix_entity=prefix)


def _others(df: DataFrame, id_col: str | None) -> tuple[str, list[str]]:
    id_col = id_col or df.columns[0]
    return id_col, [c for c in df.columns if c != id_col]


def values_text(df: DataFrame, id_col: str | None = None) -> Column:
    """Non-null values after the id, in column order, joined by a space and scrubbed."""
    _, others = _others(df, id_col)
    return scrub_row_text(F.concat_ws(" ", *[F.col(c).cast("string") for c in others]))


def names_values_text(df: DataFrame, id_col: str | None = None) -> Column:
    """'name value' per column after the id (null written 'null'), joined by a space and scrubbed."""
    _, others = _others(df, id_col)
    pairs = [F.concat(F.lit(c + " "), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in others]
    return scrub_value(F.concat_ws(" ", *pairs))


ROW_MODES = ("values", "names_values", "id_values", "id_names_values", "names")


def row_profiles(df: DataFrame, mode: str = "values", id_col: str | None = None) -> DataFrame:
    """One profile per distinct row: (entity, attributes).

    values: non-id values; names_values: column name and value pairs;
    id_values / id_names_values: the same prefixed by the local name of the id;
    names: the table's column names after the id (its schema signature).
    """
    id_col, others = _others(df, id_col)
    rows = df.distinct()
    ident = F.col(id_col).cast("string")
    if mode == "values":
        text = values_text(rows, id_col)
    elif mode == "names_values":
        text = names_values_text(rows, id_col)
    elif mode == "id_values":
        text = F.concat(local_name(ident), F.lit(" "), values_text(rows, id_col))
    elif mode == "id_names_values":
        text = F.concat(local_name(ident), F.lit(" "), names_values_text(rows, id_col))
    elif mode == "names":
        text = F.lit(" ".join(others))
    else:
        raise ValueError(f"unknown row mode {mode!r}; expected one of {ROW_MODES}")
    return rows.select(ident.alias("entity"), text.alias("attributes"))


def row_scrub_text(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Row text with nulls written 'null', then ',' to space, one trailing space removed,
    every ' null' removed, '/' removed and ' - ' to a space (in this order)."""
    id_col, others = _others(df, id_col)
    rows = df.distinct()
    text = scrub_value(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in others]))
    text = F.regexp_replace(text, " null", "")
    text = F.regexp_replace(text, "/", "")
    text = F.regexp_replace(text, " - ", " ")
    return rows.select(F.col(id_col).cast("string").alias(id_col), text.alias("text"))


def prefix_ids(df: DataFrame, prefix: str, id_col: str = "entity", sep: str = "_") -> DataFrame:
    """Prefix an id column with a source name."""
    return df.withColumn(id_col, F.concat(F.lit(prefix + sep), F.col(id_col)))


def union_profiles(parts: Iterable[tuple[str, DataFrame]], distinct: bool = True) -> DataFrame:
    """Union (source, profile) parts into (entity, source, attributes) with source-prefixed ids."""
    out = None
    for source, prof in parts:
        p = prefix_ids(prof, source).select("entity", F.lit(source).alias("source"), "attributes")
        out = p if out is None else out.unionByName(p)
    if out is None:
        raise ValueError("no profile parts given")
    return out.distinct() if distinct else out


def fill_nulls(df: DataFrame, token: str = "null") -> DataFrame:
    """Replace nulls of string columns by a token."""
    return df.na.fill(token)
