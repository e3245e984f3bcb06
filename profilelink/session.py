"""Session helpers: building a local session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "profilelink") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system; a
    folder is only invented for local sessions, where the machine's disk is
    shared by every executor thread.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="profilelink-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing upstream stages) and, unlike an RDD checkpoint, computes the
    plan once and gives the optimizer real file sizes for its join choices.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df, *keys: str):
    """``df`` dealt by ``keys`` to as many partitions as the session's shuffles have.

    For the input of a step whose output is far larger: by the input's size alone, adaptive
    execution would leave all the work to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def exploded_once(rows: DataFrame, items: Column, name: str) -> DataFrame:
    """``rows`` once for each of ``items`` that is not null, for an array that is costly to compute.

    The inner form of explode computes its array once more to leave out rows without items.
    """
    return rows.select("*", F.explode_outer(items).alias(name)).filter(F.col(name).isNotNull())


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access in local mode."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
