"""One table of every line that the loading jobs reject, so that bad data can be repaired and loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelink.plans import crm, kg, vectors
from profilelink.plans.common import table
from profilelink.plans.runs import RunFolder
from profilelink.sources.tables import union_all


def rejected_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(source_table, line_id, line, reason) of every rejected line of the three text inputs.

    Blank lines and comments are skipped by the readers, not rejected, but an empty vector
    line is.  The run's folder keeps this table as ``quarantine``.
    """
    malformed = F.col("status") == "malformed"
    invalid = vectors.parsed(spark, data_dir).filter(~F.col("valid"))
    numbers = F.when(F.trim("line") == "", "no number").otherwise("not a decimal number")
    parts = {
        "kg_lines": kg.parsed_lines(spark, data_dir).filter(malformed),
        "vector_text": invalid.select(F.col("vec_id").alias("line_id"), "line", numbers.alias("reason")),
        "crm_csv_lines": crm.parsed_csv_lines(table(spark, data_dir, "crm_csv_lines")).filter(malformed),
    }
    rows = union_all([df.select(F.lit(name).alias("source_table"), "line_id", "line", "reason") for name, df in parts.items()])
    return RunFolder(spark, "rejected-lines", out_dir).step("quarantine", lambda: rows)
