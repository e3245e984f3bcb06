"""k-means models of several sizes: cost, silhouette and centres checked against all vectors and all pairs."""

from __future__ import annotations

import numpy as np

from profilelink.operators import centroids


def check(rows: np.ndarray, k: int, centers: np.ndarray, cost: float, silhouette: float) -> None:
    d = ((rows[:, None] - centers[None]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    assert len(centers) == k == len(set(own.tolist()))
    assert np.isclose(cost, d.min(axis=1).sum())
    means = np.stack([rows[own == c].mean(axis=0) for c in range(k)])
    assert ((rows - means[own]) ** 2).sum() >= 0.99 * cost
    pairs = ((rows[:, None] - rows[None]) ** 2).sum(axis=2)
    scores = []
    for i, c in enumerate(own):
        sizes = np.bincount(own, minlength=k)
        means_to = np.array([pairs[i, own == other].sum() for other in range(k)])
        a = means_to[c] / max(sizes[c] - 1, 1)
        b = min(means_to[other] / sizes[other] for other in range(k) if other != c)
        scores.append(0.0 if sizes[c] == 1 else (b - a) / max(a, b))
    assert np.isclose(silhouette, np.mean(scores))


def test_few_distinct_vectors_and_none(spark):
    table = spark.createDataFrame([([1.0, 2.0],)] * 5 + [([3.0, 2.0],)], "values array<double>")
    models, sums = centroids.fit_models(table, (2, 3))
    assert {k: sorted(c.tolist()) for k, c in models.items()} == {2: [[1, 2], [3, 2]], 3: [[1, 2], [3, 2]]}
    assert centroids.silhouettes(table, models, sums) == {2: 5 / 6, 3: 5 / 6}
    assert centroids.fit_models(table.limit(0), (2,)) == ({}, {})
    models, sums = centroids.fit_models(table.limit(3), (2,))
    assert centroids.silhouettes(table.limit(3), models, sums) == {2: None}
