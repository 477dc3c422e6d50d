"""K-center clustering reports over the pickup and embedding tables, and self-tuned outliers.

The self-tuned method sets the outlier distance D to the radius of a two-round k-center
clustering, so D adapts to the spread of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.operators import exact, grid, kcenter
from rarepoint.plans.pickup_outliers import pickup_points
from rarepoint.plans.tables import load
from rarepoint.workdir import checkpoint

K = 200
L = 16
M = 10


def pickup_farthest_first(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return kcenter.farthest_first(pickup_points(spark, tables_dir), k)


def pickup_coreset(spark: SparkSession, tables_dir: str, k: int = K, l: int = L) -> DataFrame:
    return kcenter.kcenter_coreset(pickup_points(spark, tables_dir), k, l)


def pickup_centers(spark: SparkSession, tables_dir: str, k: int = K, l: int = L) -> DataFrame:
    return kcenter.kcenter_centers(pickup_points(spark, tables_dir), k, l)


def _clustered(spark: SparkSession, tables_dir: str, k: int, l: int):
    pts = pickup_points(spark, tables_dir)
    centers = kcenter.kcenter_centers(pts, k, l)
    return pts, centers, kcenter.assign_centers(pts, centers)


def pickup_assignments(spark: SparkSession, tables_dir: str, k: int = K, l: int = L) -> DataFrame:
    return _clustered(spark, tables_dir, k, l)[2]


def pickup_radius(spark: SparkSession, tables_dir: str, k: int = K, l: int = L) -> DataFrame:
    return kcenter.radius(_clustered(spark, tables_dir, k, l)[2])


def learned_radius(assigned: DataFrame) -> float | None:
    """The clustering radius as a number; it parameterises the grids that follow."""
    return assigned.agg(F.max("distance").alias("r")).collect()[0]["r"]


def _require_radius(r: float | None) -> float:
    if r is None:
        raise ValueError("there are no points to cluster")
    if not r > 0:
        raise ValueError(
            "the k-center radius is 0: K reaches the number of distinct points; use a smaller K"
        )
    return float(r)


def auto_radius_summary(points: DataFrame, k: int, l: int, m: int) -> DataFrame:
    """``radius, sure_outliers, uncertain_points`` with D set to the clustering radius."""
    centers = kcenter.kcenter_centers(points, k, l)
    r = _require_radius(learned_radius(kcenter.assign_centers(points, centers)))
    summary = grid.approx_outlier_summary(points, r, m)
    return summary.select(F.lit(r).alias("radius"), "sure_outliers", "uncertain_points")


def pickup_auto_radius_outliers(
    spark: SparkSession, tables_dir: str, m: int = M, k: int = K, l: int = L
) -> DataFrame:
    return auto_radius_summary(pickup_points(spark, tables_dir), k, l, m)


def pickup_auto_radius_exact(
    spark: SparkSession, tables_dir: str, m: int = M, k: int = K, l: int = L
) -> DataFrame:
    pts, _, assigned = _clustered(spark, tables_dir, k, l)
    r = _require_radius(learned_radius(assigned))
    n = exact.count_outliers(pts, r, m)
    return n.select(F.lit(r).alias("radius"), "exact_outliers")


def pickup_cluster_sizes(spark: SparkSession, tables_dir: str, k: int = K, l: int = L) -> DataFrame:
    _, centers, assigned = _clustered(spark, tables_dir, k, l)
    sizes = assigned.groupBy("center_rank").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("distance").alias("max_distance")
    )
    return (
        centers.select(F.col("rank").alias("center_rank"), F.col("id").alias("center_id"))
        .join(sizes, "center_rank")
        .select("center_rank", "center_id", "n_points", "max_distance")
    )


def pickup_farthest_points(
    spark: SparkSession, tables_dir: str, k: int = K, l: int = L, top: int = 20
) -> DataFrame:
    pts, _, assigned = _clustered(spark, tables_dir, k, l)
    far = assigned.orderBy(F.desc("distance"), "id").limit(int(top))
    w = Window.orderBy(F.desc("distance"), "id")
    return far.join(pts, "id").select(
        F.row_number().over(w).alias("rank"), "id", "x", "y", "distance"
    )


SWEEP_K = (10, 50, 200, 1000)


def pickup_kcenter_sweep(
    spark: SparkSession, tables_dir: str, ks=SWEEP_K, l: int = L, m: int = M
) -> DataFrame:
    """Per K: the radius and the self-tuned grid counts (null when the radius is 0).

    A traversal for a smaller K is the beginning of one for a larger K, so round one runs once.
    """
    pts = checkpoint(pickup_points(spark, tables_dir))
    picks = checkpoint(kcenter.kcenter_coreset(pts, max(ks), l))
    parts = []
    for k in ks:
        core = picks.where(F.col("rank") <= kcenter.check_k(k)).drop("bucket", "rank")
        centers = kcenter.farthest_first(core, k)
        r = learned_radius(kcenter.assign_centers(pts, centers))
        if r is not None and r > 0:
            s = grid.approx_outlier_summary(pts, r, m)
            parts.append(
                s.select(
                    F.lit(int(k)).alias("k"), F.lit(float(r)).alias("radius"),
                    "sure_outliers", "uncertain_points",
                )
            )
        else:
            parts.append(
                spark.createDataFrame(
                    [(int(k), None if r is None else float(r), None, None)],
                    "k int, radius double, sure_outliers long, uncertain_points long",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EMBEDDING_DIMS = 64


def embedding_vectors(spark: SparkSession, tables_dir: str, dims: int = EMBEDDING_DIMS) -> DataFrame:
    """Vectors ``id, vec`` of exactly ``dims`` finite components, widened to double."""
    emb = load(spark, tables_dir, "embeddings")
    vec = F.transform("embedding", lambda v: v.cast("double"))
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == dims)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    )
    return emb.where(ok).select(F.col("vec_id").alias("id"), vec.alias("vec"))


def embedding_kcenter(spark: SparkSession, tables_dir: str, k: int = 50, l: int = 4) -> DataFrame:
    vecs = embedding_vectors(spark, tables_dir)
    centers = kcenter.kcenter_centers(vecs, k, l, vector="vec")
    assigned = kcenter.assign_centers(vecs, centers, vector="vec")
    r = kcenter.radius(assigned)
    return centers.crossJoin(F.broadcast(r)).select(
        "rank", F.col("id").alias("vec_id"), "radius"
    )


def daily_radius(points: DataFrame, k: int = K, l: int = L) -> DataFrame:
    """Per ``day``: the day's point count and the radius of its own two-round k-center
    clustering, ``day, n_points, k, radius``.

    Every day is clustered separately in one plan (per-day buckets, then per-day centers), so the
    series shows how the self-tuned outlier distance moves from day to day. The centers of all
    days together number at most days x K.
    """
    k = kcenter.check_k(k)
    pts = kcenter.buckets(points.select("day", "id", "x", "y"), l).withColumn("_k", F.lit(k))
    centers = kcenter.multi_request_centers(pts, "day", "_k")
    assigned = kcenter.assign_centers_by(pts, centers, "day")
    radii = assigned.groupBy("day").agg(F.max("distance").alias("radius"))
    n = points.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("n_points"))
    return n.join(radii, "day").select(
        "day", "n_points", F.lit(k).cast("int").alias("k"), "radius"
    )


def pickup_daily_radius(
    spark: SparkSession, tables_dir: str, k: int = K, l: int = L
) -> DataFrame:
    """The k-center radius of each pickup day's valid points (day of ``picked_at`` as stored)."""
    from rarepoint.sources.pickups import clean_pickups_with

    pts = clean_pickups_with(load(spark, tables_dir, "pickups"), "picked_at").select(
        "id", "x", "y", F.to_date("picked_at").alias("day")
    )
    return daily_radius(pts, k, l)
