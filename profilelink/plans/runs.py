"""The folder in which a job leaves its tables: results, reports and rows set aside."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from profilelink.session import scratch_path
from profilelink.streaming import commits

_KEY = "run"


class RunFolder:
    """Named tables of one run of a job, under ``root``.

    Each table is written once and read back from there.  A run that was cut short is
    opened on its old folder and goes on after the last table it finished, so new input
    needs a new folder.
    """

    def __init__(self, spark: SparkSession, name: str, out_dir: str | None = None):
        self.spark = spark
        self.root = (out_dir or scratch_path(spark, name)).rstrip("/")

    def has(self, table: str) -> bool:
        return _KEY in commits.committed_batches(self.spark, self.root, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*commits.committed(self.spark, self.root, table))

    def step(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table as written, by this call unless an earlier one did."""
        if not self.has(table):
            commits.write_batch(build(), self.root, table, _KEY)
        return self.read(table)
