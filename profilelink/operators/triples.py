"""Operators over parsed triples: dedupe, cleaning filters, local names, literal values, type selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelink.functions.text import local_name
from profilelink.sources.ntriples import TRIPLE_COLUMNS

# Predicates dropped by substring match (case-sensitive) when facts are cleaned.
DATE_PREDICATES = ("birthDate", "deathDate", "date", "highlights")
# Schema predicates dropped by substring match by the stricter cleaning.
SCHEMA_PREDICATES = ("#type", "#subClassOf", "#wasDerivedFrom", "owl", "#domain", "#range", "#subPropertyOf")
# Datatypes (local name after '#') whose lexical form is read as a number.
NUMERIC_DATATYPES = ("integer", "nonNegativeInteger", "float", "double", "decimal", "gYear")
RDF_TYPE = "22-rdf-syntax-ns#type"


def distinct_triples(triples: DataFrame) -> DataFrame:
    """One row per distinct triple (all six fields)."""
    return triples.select(*TRIPLE_COLUMNS).dropDuplicates(TRIPLE_COLUMNS)


def _contains_any(col: str, needles: Iterable[str]):
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.col(col).contains(n)
    return cond


def clean_facts(
    triples: DataFrame,
    exclude: Iterable[str] = DATE_PREDICATES,
    langs: Iterable[str] = ("en",),
    keep_blank: bool = False,
) -> DataFrame:
    """Distinct triples kept by the cleaning rules, with local names s, p, o added.

    A triple is dropped when its predicate IRI contains any ``exclude`` string,
    when its object is a literal whose language is set and not in ``langs``, and
    (unless ``keep_blank``) when subject or object is a blank node.  The six
    triple columns are kept next to s, p, o so later steps can still tell IRIs
    of different namespaces apart.
    """
    t = distinct_triples(triples)
    keep = ~_contains_any("predicate", exclude)
    lang_ok = (F.col("object_kind") != "literal") | F.col("lang").isNull() | F.col("lang").isin(*langs)
    keep = keep & lang_ok
    if not keep_blank:
        keep = keep & (F.col("object_kind") != "blank") & ~F.col("subject").startswith("_:")
    return t.filter(keep).select(
        *TRIPLE_COLUMNS,
        local_name("subject").alias("s"),
        local_name("predicate").alias("p"),
        F.when(F.col("object_kind") == "iri", local_name("object")).otherwise(F.col("object")).alias("o"),
    )


def clean_facts_schema(triples: DataFrame) -> DataFrame:
    """Cleaning that also drops schema predicates (type, subClassOf, owl terms, ...)."""
    return clean_facts(triples, exclude=tuple(DATE_PREDICATES) + tuple(SCHEMA_PREDICATES))


def local_names(triples: DataFrame) -> DataFrame:
    """Every distinct IRI used as subject, predicate or IRI object, with its local name."""
    subj = triples.filter(~F.col("subject").startswith("_:")).select(F.col("subject").alias("iri"))
    pred = triples.select(F.col("predicate").alias("iri"))
    obj = triples.filter(F.col("object_kind") == "iri").select(F.col("object").alias("iri"))
    iris = subj.unionByName(pred).unionByName(obj).distinct()
    return iris.select("iri", local_name("iri").alias("local_name"))


def literal_values(triples: DataFrame) -> DataFrame:
    """Distinct literals with a numeric reading for numeric datatypes and their fact counts."""
    lits = triples.filter(F.col("object_kind") == "literal")
    agg = lits.groupBy(F.col("object").alias("lexical"), "lang", "datatype").agg(F.count(F.lit(1)).alias("n_facts"))
    dt_name = F.element_at(F.split(F.col("datatype"), "#"), -1)
    numeric = F.col("datatype").contains("#") & dt_name.isin(*NUMERIC_DATATYPES)
    number = F.when(numeric, F.expr("try_cast(trim(lexical) as double)"))
    number = F.when(F.col("lexical").rlike(r"^[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"), number)
    return agg.select("lexical", "lang", "datatype", number.alias("number"), "n_facts")


def subjects_of_type(facts: DataFrame, types: Iterable[str], type_predicate: str = RDF_TYPE) -> DataFrame:
    """Distinct subjects (local name ``s``) with a type fact whose object is in ``types``."""
    return (
        facts.filter((F.col("p") == type_predicate) & F.col("o").isin(*list(types)))
        .select("s")
        .distinct()
    )


def facts_of_type(facts: DataFrame, types: Iterable[str] = ("Person",)) -> DataFrame:
    """All clean facts of subjects that have one of the given types (a semi join)."""
    return facts.join(subjects_of_type(facts, types), "s", "left_semi")


def triples_from_table(df: DataFrame, table: str, id_col: str | None = None, sep: str = "/") -> DataFrame:
    """Rows to facts: s = table + sep + id, p = column name, o = value as text, one per non-null cell."""
    id_col = id_col or df.columns[0]
    others = [c for c in df.columns if c != id_col]
    stacked = df.select(
        F.concat(F.lit(table + sep), F.col(id_col).cast("string")).alias("s"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("p"), F.col(c).cast("string").alias("o")) for c in others])
        ).alias("kv"),
    )
    return stacked.select("s", "kv.p", "kv.o").filter(F.col("o").isNotNull())


def same_as_edges(triples: DataFrame, suffix: str = "#sameAs") -> DataFrame:
    """Distinct (subject, object) IRI pairs of sameAs facts, self pairs removed."""
    return (
        triples.filter(
            F.col("predicate").endswith(suffix)
            & (F.col("object_kind") == "iri")
            & ~F.col("subject").startswith("_:")
            & (F.col("subject") != F.col("object"))
        )
        .select(F.col("subject").alias("src"), F.col("object").alias("dst"))
        .distinct()
    )
