"""An append-only, replay-safe folder of batch outputs.

Every batch writes its rows into a fresh attempt folder and then creates an
empty commit marker ``_commits/<name>/<batch>__<attempt>``.  Nothing is ever
deleted or overwritten: a replayed batch writes a second attempt with the
same rows, and readers take exactly one committed attempt per batch key.
Markers go through the Hadoop FileSystem API of the session, so this works on
any file system Spark writes to, without a Spark job per marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SEP = "__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_commits/{name}"


def write_batch(df: DataFrame, root: str, name: str, batch_key: str) -> None:
    """Write ``df`` as one attempt of batch ``batch_key`` of output ``name`` and commit it."""
    spark = df.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/{name}/{attempt}")
    fs, p = _fs(spark, f"{_marker_dir(root, name)}/{batch_key}{_SEP}{attempt}")
    fs.create(p, False).close()


def _markers(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    fs, d = _fs(spark, _marker_dir(root, name))
    if not fs.exists(d):
        return {}
    chosen: dict[str, str] = {}
    for st in fs.listStatus(d):
        batch, _, attempt = st.getPath().getName().rpartition(_SEP)
        if batch not in chosen or attempt < chosen[batch]:
            chosen[batch] = attempt
    return chosen


def committed(spark: SparkSession, root: str, name: str, after: str = "") -> list[str]:
    """Folders of the chosen attempt of every committed batch of ``name`` whose key is greater than ``after``."""
    return [f"{root.rstrip('/')}/{name}/{a}" for key, a in _markers(spark, root, name).items() if key > after]


def read_batch(spark: SparkSession, root: str, name: str, batch_key: str, schema: str) -> DataFrame:
    """The chosen committed attempt of one batch of ``name``."""
    attempt = _markers(spark, root, name)[batch_key]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}/{attempt}")


def committed_batches(spark: SparkSession, root: str, name: str) -> set[str]:
    return set(_markers(spark, root, name))


def read_output(spark: SparkSession, root: str, name: str, schema: str, after: str = "") -> DataFrame:
    """Union of the committed attempts of ``name`` with keys greater than ``after``; empty with ``schema`` when none."""
    paths = committed(spark, root, name, after)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
