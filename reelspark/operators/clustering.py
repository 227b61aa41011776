"""k-means as distributed Lloyd iterations, and MLlib k-means helpers.

Each Lloyd step is one pass over the points: every point picks its nearest
centre with native expressions against the current centres (a handful of
literals), and one grouped aggregate returns the new centre sums. Only the
centres (k rows per group) travel to the driver, never the points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.session import materialize, work_dir


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)),
               F.lit(0.0))


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; ties go to the lower index."""
    best = F.least(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]) \
        if len(centres) > 1 else F.struct(_sq_dist(cols, centres[0]).alias("d"), F.lit(0).alias("i"))
    return best["i"], best["d"]


def lloyd(points: DataFrame, cols: Sequence[str], centres: list[list[float]],
          max_steps: int = 20) -> tuple[DataFrame, list[list[float]]]:
    """Lloyd iterations from fixed starting centres.

    Each step assigns every point to its nearest centre and moves each centre to
    the mean of its points (an empty cluster keeps its centre). Iteration stops
    when the centres stop moving or after ``max_steps``. Returns the points with ``cluster`` (their last assignment)
    and ``dist2`` (squared distance to their cluster's final centre), and the
    final centres.
    """
    pts = materialize(points, work_dir(points.sparkSession, "cluster-points"))
    current = [list(map(float, c)) for c in centres]
    assigned_with = current
    for _ in range(max_steps):
        assigned_with = current
        idx, _ = nearest_centre(cols, current)
        sums = (pts.select(idx.alias("k"), *cols).groupBy("k")
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols]).collect())
        moved = [list(c) for c in current]
        for row in sums:
            moved[row["k"]] = [row[c] / row["n"] for c in cols]
        # the order in which sums are added up changes their last digits even when no point changes its cluster
        if all(math.isclose(a, b, rel_tol=1e-12) for new, old in zip(moved, current) for a, b in zip(new, old)):
            break
        current = moved
    return _label(pts, cols, assigned_with, current), current


def _label(pts: DataFrame, cols: Sequence[str], assigned_with, final) -> DataFrame:
    idx, _ = nearest_centre(cols, assigned_with)
    labelled = pts.withColumn("cluster", idx.cast("int"))
    dist = F.lit(None).cast("double")
    for i, c in enumerate(final):
        dist = F.when(F.col("cluster") == i, _sq_dist(cols, c)).otherwise(dist)
    return labelled.withColumn("dist2", dist)


def first_distinct_points(points: DataFrame, cols: Sequence[str], k: int) -> list[list[float]]:
    """The first k distinct points in ascending column order (a bounded top-k)."""
    rows = points.select(*cols).distinct().orderBy(*cols).limit(k).collect()
    return [[float(r[c]) for c in cols] for r in rows]


# ---------------------------------------------------------------- MLlib k-means

def fit_kmeans(vectors: DataFrame, k: int, max_iter: int, seed: int, init_mode: str = "random",
               features: str = "features") -> KMeansModel:
    return KMeans(k=k, maxIter=max_iter, seed=seed, initMode=init_mode, featuresCol=features,
                  predictionCol="cluster").fit(vectors)


def assign_with_model(model: KMeansModel, vectors: DataFrame, features: str = "features") -> DataFrame:
    """Rows with ``cluster`` and ``dist2`` to the model's centre of that cluster."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    scored = model.transform(vectors)
    arr = vector_to_array(features)
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centres):
        d = F.aggregate(F.zip_with(arr, F.array(*[F.lit(x) for x in c]), lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, x: acc + x)
        dist = F.when(F.col("cluster") == i, d).otherwise(dist)
    return scored.withColumn("cluster", F.col("cluster").cast("int")).withColumn("dist2", dist)


def to_vectors(df: DataFrame, array_col: str, out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(array_col))


# ---------------------------------------------------------------- two-means per group

def _dist_to(arr: Column, centre: Column) -> Column:
    return F.aggregate(F.zip_with(arr, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def grouped_two_means(points: DataFrame, group: str, feat: str, order: str, max_steps: int = 20) -> DataFrame:
    """Separate 2-means clusterings of each group's feature arrays, all groups in one pass per step.

    Start centres per group: the point first in ``order``, and the point
    farthest from it (ties: first in ``order``). The centres of all groups form
    a table of two rows per group, small enough to broadcast; each step joins
    it, assigns points, and aggregates new centres per (group, cluster), so a
    group of any size is spread over many tasks. A group whose points are all
    equal is wholly cluster 0. Returns the points with ``cluster``.
    """
    pts = materialize(points, work_dir(points.sparkSession, "cluster-points"))
    first = pts.groupBy(group).agg(F.min_by(feat, F.col(order)).alias("c0"))
    dist = pts.join(F.broadcast(first), group).withColumn("_d", _dist_to(F.col(feat), F.col("c0")))
    spread = dist.groupBy(group).agg(F.max("_d").alias("_spread"))
    far = (dist.join(F.broadcast(spread), group).filter(F.col("_d") == F.col("_spread"))
           .groupBy(group).agg(F.min_by(feat, F.col(order)).alias("c1"), F.first("_spread").alias("_spread")))
    init = first.join(far, group).collect()
    centres = {r[group]: ([float(x) for x in r["c0"]], [float(x) for x in r["c1"]])
               for r in init if r["_spread"] and r["_spread"] > 0}
    spark = points.sparkSession
    dims = len(next(iter(centres.values()))[0]) if centres else 0

    def centre_table(cs):
        rows = [(g, a, b) for g, (a, b) in cs.items()]
        return spark.createDataFrame(rows, f"{group} string, c0 array<double>, c1 array<double>")

    def assign(cs) -> DataFrame:
        joined = pts.join(F.broadcast(centre_table(cs)), group)
        d0, d1 = _dist_to(F.col(feat), F.col("c0")), _dist_to(F.col(feat), F.col("c1"))
        return joined.withColumn("cluster", F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0))).drop("c0", "c1")

    for _ in range(max_steps if centres else 0):
        labelled = assign(centres)
        sums = (labelled.groupBy(group, "cluster")
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(feat)[j]).alias(f"s{j}") for j in range(dims)])
                .collect())
        moved = {g: [list(a), list(b)] for g, (a, b) in centres.items()}
        for r in sums:
            moved[r[group]][r["cluster"]] = [r[f"s{j}"] / r["n"] for j in range(dims)]
        moved = {g: (a, b) for g, (a, b) in moved.items()}
        if moved == centres:
            break
        centres = moved
    if not centres:
        return pts.withColumn("cluster", F.lit(0))
    clustered = assign(centres)
    degenerate = pts.join(F.broadcast(centre_table(centres).select(group)), group, "left_anti") \
        .withColumn("cluster", F.lit(0))
    return clustered.unionByName(degenerate)


def number_by_mean(labelled: DataFrame, group: str, value: str) -> DataFrame:
    """Renumber each group's two clusters so that cluster 0 has the lower mean ``value``."""
    means = labelled.groupBy(group).agg(
        F.avg(F.when(F.col("cluster") == 0, F.col(value))).alias("m0"),
        F.avg(F.when(F.col("cluster") == 1, F.col(value))).alias("m1"))
    swap = means.select(group, (F.col("m0").isNotNull() & F.col("m1").isNotNull()
                                & (F.col("m1") < F.col("m0"))).alias("_swap"))
    out = labelled.join(F.broadcast(swap), group, "left")
    return out.withColumn("cluster", F.when(F.col("_swap"), 1 - F.col("cluster")).otherwise(F.col("cluster"))) \
        .drop("_swap")
