"""k-means models for several numbers of clusters at once, with their cost and silhouette.

Each round reads the vectors once for all models: a task adds up its vectors per model and
cluster, and only the sums reach the driver.  Starting centres are drawn and refined on a
sample of bounded size, so that few rounds over all vectors are needed.  Costs, sizes and
silhouettes always come from all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
#: A model is settled when moving its centres to their means lowers its cost by less than this share.
SETTLED = 1e-4

Models = dict[int, np.ndarray]


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((rows[:, None, :] - centers[None]) ** 2).sum(axis=2)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def starting_centers(sample: np.ndarray, k: int, seed: int, rounds: int = 20) -> np.ndarray:
    """k-means++ centres of a sample, moved to their means for some rounds.

    There are fewer than k if the sample has fewer distinct vectors.
    """
    draw = np.random.default_rng(seed)
    centers = sample[draw.integers(len(sample))][None]
    while len(centers) < k:
        far = _distances(sample, centers).min(axis=1)
        if not far.any():
            break
        centers = np.vstack([centers, sample[draw.choice(len(sample), p=far / far.sum())]])
    for _ in range(rounds):
        nearest = _distances(sample, centers).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centers))
        if not sizes.all():
            break
        centers = np.stack([sample[nearest == c].mean(axis=0) for c in range(len(centers))])
    return centers


def cluster_sums(vectors: DataFrame, models: Models, dims: int, col: str = "values") -> dict[int, np.ndarray]:
    """Per model one row per cluster: size, cost, sum of squared lengths, and the sum of its vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros((len(c), 3 + dims)) for k, c in models.items()}
        for batch in batches:
            rows = _matrix(batch.column(0), dims)
            for k, centers in models.items():
                d = _distances(rows, centers)
                facts = np.column_stack([np.ones(len(rows)), d.min(axis=1), (rows ** 2).sum(axis=1), rows])
                total[k] += (d.argmin(axis=1) == np.arange(len(centers))[:, None]) @ facts
        cells = [(k, c, i, t[c, i]) for k, t in total.items() for c in range(len(t)) for i in range(3 + dims)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*cells)], ["k", "cluster", "place", "total"])

    cells = vectors.select(col).mapInArrow(add, "k long, cluster long, place long, total double")
    sums = {k: np.zeros((len(c), 3 + dims)) for k, c in models.items()}
    for r in cells.groupBy("k", "cluster", "place").agg(F.sum("total").alias("total")).collect():
        sums[r["k"]][r["cluster"], r["place"]] = r["total"]
    return sums


def fit_models(vectors: DataFrame, ks: Sequence[int], seed: int = 1, max_rounds: int = 20, col: str = "values") -> tuple[Models, dict[int, np.ndarray]]:
    """(centres, cluster sums) of a k-means model for each k, over vectors of equal length."""
    sample = np.array([r[0] for r in vectors.select(col).orderBy(F.xxhash64(F.lit(seed), col)).limit(SAMPLE_ROWS).collect()], np.float64)
    if not len(sample):
        return {}, {}
    models = {k: starting_centers(sample, k, seed) for k in ks}
    sums = cluster_sums(vectors, models, sample.shape[1], col)
    for _ in range(max_rounds):
        moved = {}
        for k, s in sums.items():
            sizes = s[:, :1]
            if not sizes.all():  # start a lost cluster again from the sample's farthest vector
                centers = models[k][sizes[:, 0] > 0]
                moved[k] = np.vstack([centers, sample[_distances(sample, centers).min(axis=1).argmax()]])
                continue
            means = s[:, 3:] / sizes
            if (sizes * (means - models[k]) ** 2).sum() > SETTLED * s[:, 1].sum():
                moved[k] = means
        if not moved:
            break
        models |= moved
        sums |= cluster_sums(vectors, moved, sample.shape[1], col)
    return models, sums


def silhouettes(vectors: DataFrame, models: Models, sums: dict[int, np.ndarray], col: str = "values") -> dict[int, float | None]:
    """Mean silhouette of each model by squared Euclidean distance; null for a single cluster.

    The distances of a vector to all members of a cluster add up from the cluster's sums.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(models, 0.0)
        for batch in batches:
            for k, centers in models.items():
                rows = _matrix(batch.column(0), centers.shape[1])
                n, lengths, added = sums[k][:, 0], sums[k][:, 2], sums[k][:, 3:]
                own = np.arange(len(rows)), _distances(rows, centers).argmin(axis=1)
                apart = n * (rows ** 2).sum(axis=1)[:, None] + lengths - 2 * rows @ added.T
                inside = apart[own] / np.maximum(n[own[1]] - 1, 1)
                means = apart / n
                means[own] = np.inf
                outside = means.min(axis=1)
                larger = np.maximum(inside, outside)
                good = (n[own[1]] > 1) & (larger > 0) & np.isfinite(larger)
                total[k] += float(((outside - inside)[good] / larger[good]).sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()))], ["k", "total"])

    totals = vectors.select(col).mapInArrow(score, "k long, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
    return {r["k"]: float(r["total"] / sums[r["k"]][:, 0].sum()) if len(models[r["k"]]) > 1 else None for r in totals}
