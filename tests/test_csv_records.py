"""CSV lines against Python's csv module, and the jobs that read them."""

from __future__ import annotations

import csv
from collections import Counter

from pyspark.sql import functions as F

from profilelink.plans import crm, quarantine
from profilelink.plans.common import table
from profilelink.plans.runs import RunFolder
from profilelink.sources.csv_records import parse_records

LINES = ["1,a,b", '"1","a, b","say ""hi"""', "1,,", '1,"",x', ",a,b", '"",a,b', "", "  ", "1,a", "1,a,b,c", '"1,a,b', '1,"a,b', '1,a,"x""', None]


def test_records_and_reasons(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id int, line string")
    rows = parse_records(lines, {"t": ["id", "a", "b"]}, F.lit("t")).orderBy("line_id").collect()
    assert [r["status"] for r in rows] == ["valid"] * 4 + ["malformed"] * 2 + ["skipped"] * 2 + ["malformed"] * 5 + ["skipped"]
    assert [r["fields"] for r in rows[:4]] == [["1", "a", "b"], ["1", "a, b", 'say "hi"'], ["1", None, None], ["1", "", "x"]]
    assert [r["reason"] for r in rows[4:]] == ["empty key"] * 2 + [None] * 2 + ["2 fields instead of 3", "4 fields instead of 3"] + ["quote not closed"] * 3 + [None]
    assert parse_records(lines.limit(1), {"t": ["id"]}, F.lit("u")).first()["reason"] == "unknown table"


def accepted(lines) -> Counter:
    """The entities of well-formed records by Python's csv module."""
    found = Counter()
    for r in lines:
        name = r["file"].removesuffix(".csv")
        if r["line"].count('"') % 2 == 0 and r["line"].strip():
            fields = next(csv.reader([r["line"]]))
            if len(fields) == len(crm.CRM_COLUMNS[name]) and fields[0]:
                found[name, f"{name}_{fields[0]}"] += 1
    return found


def test_clusters_of_csv_records(spark, sf001, tmp_path):
    lines = table(spark, sf001, "crm_csv_lines").collect()
    rows = crm.crm_schema_clustering_csv(spark, sf001, f"{tmp_path}/run").collect()
    good = accepted(lines)
    assert sorted((r["source_table"], r["entity"]) for r in rows) == sorted(good)
    least = {name: min(e for n, e in good if n == name) for name in crm.CRM_COLUMNS}
    assert {(r["source_table"], r["cluster_id"]) for r in rows} == set(least.items())  # no two of these tables are alike
    report = RunFolder(spark, "", f"{tmp_path}/run").read("report").first()
    assert tuple(report) == (len(rows), 4)
