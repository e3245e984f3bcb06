"""CRM tables: schema-signature clustering, row scrubbing, load validation, customer deduplication.

The four CRM exports are header-less CSV files whose columns are named by
position (see ``CRM_COLUMNS``).  Schema clustering and load validation read these
files; the other jobs read the loaded tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.operators import clusters, features, simjoin, triples
from profilelink.operators.profiles import row_profiles, row_scrub_text
from profilelink.plans.common import link_entities, materialize, table
from profilelink.plans.runs import RunFolder
from profilelink.sources.csv_records import parse_records
from profilelink.sources.tables import read_table

# Positional column names of the header-less CRM exports.
CRM_COLUMNS = {
    "crm_employees": ["employeeNumber", "lastName", "firstName", "extension", "email", "officeCode", "reportsTo", "jobTitle"],
    "crm_customers": [
        "customerNumber", "customerName", "contactLastName", "contactFirstName", "phone", "addressLine1",
        "addressLine2", "city", "state", "postalCode", "country", "salesRepEmployeeNumber", "creditLimit",
    ],
    "crm_offices": ["officeCode", "city", "phone", "addressLine1", "addressLine2", "state", "country", "postalCode", "territory"],
    "crm_order_lines": ["orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber"],
}
CRM_TABLES = tuple(CRM_COLUMNS)
THRESHOLD = 0.40
SHARE = 0.70


def read_crm_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """One header-less CRM CSV export with its positional column names."""
    return read_table(spark, f"{csv_dir.rstrip('/')}/{name}", header=False, names=CRM_COLUMNS[name])


def _exports(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    return {n: read_crm_csv(spark, csv_dir, n) for n in CRM_TABLES}


# ---------------------------------------------------------- signatures ----

def signature_entities(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """(entity, source_table, attributes): one row per distinct table + '_' + first column value."""
    out = None
    for name, df in tables:
        first = df.columns[0]
        sig = " ".join(df.columns[1:])
        ents = df.select(F.concat(F.lit(name + "_"), F.col(first).cast("string")).alias("entity")).distinct()
        part = ents.select("entity", F.lit(name).alias("source_table"), F.lit(sig).alias("attributes"))
        out = part if out is None else out.unionByName(part)
    return out


def schema_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    return signature_entities((n, table(spark, data_dir, n)) for n in CRM_TABLES)


def cluster_signature_entities(ents: DataFrame, threshold: float = THRESHOLD, share: float | None = SHARE) -> DataFrame:
    """(entity, source_table, cluster_id): entities clustered by the signature of their table.

    Only one signature per table is compared; the number of its entities weighs its
    words in the vocabulary.  Entities without an id are left out.
    """
    ents = ents.filter(F.col("entity").isNotNull())
    tables = materialize(
        ents.groupBy("source_table", "attributes").agg(F.count(F.lit(1)).alias("n"), F.min("entity").alias("least"))
    )
    words = features.token_counts(tables.select(F.col("source_table").alias("entity"), F.col("attributes").alias("value")))
    sizes = tables.select(F.col("source_table").alias("entity"), "n")
    words = words.join(sizes, "entity").select("entity", "token", (F.col("tf") * F.col("n")).alias("tf"))
    groups = link_entities(words, threshold, share).assignment().select(F.col("entity").alias("source_table"), F.col("cluster_id").alias("root"))
    groups = tables.join(groups, "source_table")
    least = groups.groupBy("root").agg(F.min("least").alias("cluster_id"))
    named = materialize(groups.join(least, "root").select("source_table", "cluster_id"))
    return ents.join(named, "source_table").select("entity", "source_table", "cluster_id")


def schema_clustering_run(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], out_dir: str | None = None) -> RunFolder:
    """Clusters named tables by their column names.

    The run's folder keeps the ``entities``, their ``assignment`` and a ``report`` with the numbers of entities and clusters.
    """
    run = RunFolder(spark, "schema-clustering", out_dir)
    ents = run.step("entities", lambda: signature_entities(tables))
    assigned = run.step("assignment", lambda: cluster_signature_entities(ents))
    run.step("report", lambda: clusters.cluster_counts(assigned))
    return run


def crm_schema_clustering(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """(entity, source_table, cluster_id): the rows of the header-less CRM exports in ``csv_dir``, clustered by column names."""
    return schema_clustering_run(spark, _exports(spark, csv_dir).items(), out_dir).read("assignment")


def parsed_csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of the CRM exports as records, see ``parse_records``; ``file`` names a line's table with '.csv' after it."""
    name = F.when(F.col("file").endswith(".csv"), F.col("file").substr(F.lit(1), F.length("file") - 4))
    return parse_records(lines, CRM_COLUMNS, name)


def line_clustering_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> RunFolder:
    """Clusters the records of ``crm_csv_lines`` by the column names of their tables.

    The run's folder keeps the ``entities``, the malformed lines in ``quarantine``, the
    ``assignment`` and a ``report`` with the numbers of entities and clusters.
    """
    run = RunFolder(spark, "csv-schema-clustering", out_dir)
    parsed = parsed_csv_lines(table(spark, data_dir, "crm_csv_lines"))
    run.step("quarantine", lambda: parsed.filter("status = 'malformed'").select("line_id", "file", "line", "reason"))
    signatures = F.create_map(*[F.lit(x) for name, names in CRM_COLUMNS.items() for x in (name, " ".join(names[1:]))])
    entity = F.concat("source_table", F.lit("_"), F.col("fields")[0])
    ents = run.step("entities", lambda: parsed.filter("status = 'valid'").select(
        entity.alias("entity"), "source_table", signatures[F.col("source_table")].alias("attributes")).distinct())
    assigned = run.step("assignment", lambda: cluster_signature_entities(ents))
    run.step("report", lambda: clusters.cluster_counts(assigned))
    return run


def crm_schema_clustering_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(entity, source_table, cluster_id): the CRM records that arrive as CSV lines, clustered by column names."""
    return line_clustering_run(spark, data_dir, out_dir).read("assignment")


def _table_signatures(spark: SparkSession, data_dir: str):
    ents = materialize(schema_signature(spark, data_dir))
    sizes = ents.groupBy("source_table").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    sigs = ents.select("source_table", "attributes").distinct()
    counts = features.token_counts(sigs.select(F.col("source_table").alias("entity"), F.col("attributes").alias("value")))
    sets = features.token_sets(counts)
    links = simjoin.exact_self_join(sets, THRESHOLD)
    return ents, sizes, sets, links


def signature_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table1, table2, distance, n_pairs) for linked table signatures, counted without listing pairs."""
    _, sizes, sets, links = _table_signatures(spark, data_dir)
    s1 = sizes.select(F.col("source_table").alias("table1"), F.col("n").alias("n1"))
    s2 = sizes.select(F.col("source_table").alias("table2"), F.col("n").alias("n2"))
    cross = links.select(F.col("entity1").alias("table1"), F.col("entity2").alias("table2"), "distance")
    cross = cross.join(s1, "table1").join(s2, "table2").select(
        "table1", "table2", "distance", (F.col("n1") * F.col("n2")).cast("bigint").alias("n_pairs")
    )
    within = sets.select(F.col("entity").alias("table1")).join(s1, "table1").select(
        "table1", F.col("table1").alias("table2"), F.lit(0.0).alias("distance"),
        (F.col("n1") * (F.col("n1") - 1) / 2).cast("bigint").alias("n_pairs"),
    )
    return within.unionByName(cross)


def degree_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag, n_entities, total_matches, max_matches) with tag = second '_' part of the entity id."""
    ents, sizes, sets, links = _table_signatures(spark, data_dir)
    both = links.select(F.col("entity1").alias("t"), F.col("entity2").alias("o")).unionByName(
        links.select(F.col("entity2").alias("t"), F.col("entity1").alias("o"))
    )
    other = both.join(sizes.select(F.col("source_table").alias("o"), "n"), "o").groupBy("t").agg(F.sum("n").alias("n_other"))
    per_table = (
        sets.select(F.col("entity").alias("t"))
        .join(sizes.select(F.col("source_table").alias("t"), "n"), "t")
        .join(other, "t", "left")
        .select(F.col("t").alias("source_table"), ((F.col("n") - 1) + F.coalesce("n_other", F.lit(0))).cast("bigint").alias("m"))
    )
    per_entity = ents.join(per_table, "source_table").select(
        F.split(F.col("entity"), "_").getItem(1).alias("tag"), "entity", "m"
    )
    return per_entity.groupBy("tag").agg(
        F.countDistinct("entity").cast("bigint").alias("n_entities"),
        F.sum("m").cast("bigint").alias("total_matches"),
        F.max("m").cast("bigint").alias("max_matches"),
    )


# ---------------------------------------------------------------- rows ----

def row_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_scrub_text(table(spark, data_dir, "crm_customers"))


def triples_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        triples.triples_from_table(table(spark, data_dir, n).distinct(), n)
        for n in ("crm_customers", "crm_employees", "crm_offices")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def customer_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(customer_number, cluster_id): customers entered more than once, clustered by row values.

    The run's folder keeps this ``assignment`` and a ``report`` with the numbers of customers and clusters.
    """
    run = RunFolder(spark, "customer-dedup", out_dir)
    prof = row_profiles(table(spark, data_dir, "crm_customers"), "values")
    counts = features.token_counts(prof.withColumnRenamed("attributes", "value"))
    assigned = run.step("assignment", lambda: link_entities(counts, THRESHOLD, None).assignment().withColumnRenamed("entity", "customer_number"))
    run.step("report", lambda: clusters.cluster_counts(assigned))
    return assigned


# ---------------------------------------------------------- validation ----

_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def _trimmed(df: DataFrame) -> DataFrame:
    return df.select(*[F.trim(F.col(c), F.lit(" \t\r\n\f\v")).alias(c) for c in df.columns])


def validation_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, key, row as JSON): one row per check and violating input row (repeats kept).

    Values are compared after trimming.  A null violates nothing.
    """
    t = {n: _trimmed(df) for n, df in tables.items()}
    keys = {
        "crm_employees": F.col("employeeNumber"),
        "crm_customers": F.col("customerNumber"),
        "crm_offices": F.col("officeCode"),
        "crm_order_lines": F.concat_ws("/", "orderNumber", "orderLineNumber"),
    }
    out = []

    def add(name: str, check: str, rows: DataFrame):
        row = F.to_json(F.struct(*CRM_COLUMNS[name])).alias("row")
        out.append(rows.select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), keys[name].alias("key"), row))

    for name, df in t.items():
        cols = df.columns
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        # Every copy of a repeated row counts; grouping keeps null cells comparable.
        add(name, "repeated_row", dup.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_x")))
    key_cols = {"crm_employees": ["employeeNumber"], "crm_customers": ["customerNumber"], "crm_offices": ["officeCode"],
                "crm_order_lines": ["orderNumber", "orderLineNumber"]}
    for name, kc in key_cols.items():
        df = t[name]
        multi = df.distinct().groupBy(*kc).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        add(name, "key_not_unique", df.join(multi.select(*kc), kc, "left_semi"))
    emp, off, cus, ol = t["crm_employees"], t["crm_offices"], t["crm_customers"], t["crm_order_lines"]
    emp_ids = emp.select(F.col("employeeNumber").alias("_ref")).distinct()
    add("crm_employees", "unknown_office",
        emp.filter(F.col("officeCode").isNotNull())
        .join(off.select(F.col("officeCode").alias("_ref")).distinct(), F.col("officeCode") == F.col("_ref"), "left_anti"))
    add("crm_employees", "unknown_manager",
        emp.filter(F.col("reportsTo").isNotNull()).join(emp_ids, F.col("reportsTo") == F.col("_ref"), "left_anti"))
    add("crm_customers", "unknown_sales_rep",
        cus.filter(F.col("salesRepEmployeeNumber").isNotNull()).join(emp_ids, F.col("salesRepEmployeeNumber") == F.col("_ref"), "left_anti"))
    add("crm_customers", "bad_credit_limit", cus.filter(~F.col("creditLimit").rlike(_DECIMAL)))
    add("crm_order_lines", "bad_price", ol.filter(~F.col("priceEach").rlike(_DECIMAL)))
    qty_ok = F.col("quantityOrdered").rlike(_DECIMAL) & (F.expr("try_cast(quantityOrdered as double)") >= 1)
    add("crm_order_lines", "bad_quantity", ol.filter(F.col("quantityOrdered").isNotNull() & ~F.coalesce(qty_ok, F.lit(False))))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def crm_load_validate(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """(table_name, check_name, n_rows, example_key) per failed check of the header-less CRM exports in ``csv_dir``.

    The run's folder keeps each table under its name with its column names, and in ``quarantine`` the violating rows.
    """
    run = RunFolder(spark, "crm-load", out_dir)
    loaded = {n: run.step(n, lambda df=df: df) for n, df in _exports(spark, csv_dir).items()}
    bad = run.step("quarantine", lambda: validation_violations(loaded))
    return bad.groupBy("table_name", "check_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.min("key").alias("example_key")
    )
