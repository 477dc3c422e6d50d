"""Distance-based outlier reports over the pickup table.

Each function takes a session and the folder holding the tables and returns a DataFrame. The
parameters default to the values the reports are normally run with (D = 0.02 degrees, M = 10).
SQL constants beside them state the same results naively, for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.operators import exact, grid, kcenter, regions
from rarepoint.operators.balls import ball_weights
from rarepoint.operators.quantiles import weighted_quantiles
from rarepoint.plans.tables import load
from rarepoint.sources.pickups import clean_pickups, clean_pickups_with, pickup_rejects
from rarepoint.workdir import checkpoint

D = 0.02
M = 10


def pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickup points ``id, x, y``."""
    return clean_pickups(load(spark, tables_dir, "pickups"))


def valid_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_points(spark, tables_dir)


def rejected_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_rejects(load(spark, tables_dir, "pickups"))


def count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_points(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_points"))


def bucketed_points(spark: SparkSession, tables_dir: str, l: int = 16) -> DataFrame:
    return kcenter.buckets(pickup_points(spark, tables_dir), l).select("id", "x", "y", "bucket")


def pickup_cell_counts(spark: SparkSession, tables_dir: str, d: float = D) -> DataFrame:
    return grid.cell_counts(pickup_points(spark, tables_dir), d)


def truncated_cell_counts(spark: SparkSession, tables_dir: str, d: float = D) -> DataFrame:
    return grid.cell_counts(pickup_points(spark, tables_dir), d, rounding="trunc")


def pickup_cell_neighborhoods(spark: SparkSession, tables_dir: str, d: float = D) -> DataFrame:
    return grid.cell_neighborhoods(grid.cell_counts(pickup_points(spark, tables_dir), d))


def pickup_point_labels(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return grid.classify_points(pickup_points(spark, tables_dir), d, m)


def pickup_approx_summary(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return grid.approx_outlier_summary(pickup_points(spark, tables_dir), d, m)


def truncated_approx_summary(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return grid.approx_outlier_summary(pickup_points(spark, tables_dir), d, m, rounding="trunc")


def pickup_regions(spark: SparkSession, tables_dir: str, d: float = 0.002, m: int = M) -> DataFrame:
    """The separate areas in which pickups concentrate; outliers belong to none."""
    return regions.regions(pickup_points(spark, tables_dir), d, m)


def pickup_smallest_cells(
    spark: SparkSession, tables_dir: str, d: float = D, k: int = 5
) -> DataFrame:
    return grid.smallest_cells(grid.cell_counts(pickup_points(spark, tables_dir), d), k)


def pickup_neighbor_counts(spark: SparkSession, tables_dir: str, d: float = D) -> DataFrame:
    return exact.neighbor_counts(pickup_points(spark, tables_dir), d)


QUANTILES = {"p0_1": 1, "p1": 10, "p5": 50, "p10": 100, "p50": 500}


def neighbor_quantiles(points: DataFrame, d: float) -> DataFrame:
    """Per ``base`` of the points, quantiles of how many points of any base lie within ``d``."""
    balls = ball_weights(points.select("base", "x", "y"), d)
    counts = balls.groupBy("base", "neighbors").agg(F.count(F.lit(1)).alias("w"))
    return weighted_quantiles(counts, "base", "neighbors", "w", QUANTILES).withColumnRenamed(
        "n", "n_points"
    )


def pickup_neighbor_quantiles(spark: SparkSession, tables_dir: str, d: float = D) -> DataFrame:
    """How crowded each base's pickups are, to choose M: at M = p1 about one in a hundred is an outlier."""
    return neighbor_quantiles(clean_pickups_with(load(spark, tables_dir, "pickups"), "base"), d)


def pickup_exact_outliers(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return exact.exact_outliers(pickup_points(spark, tables_dir), d, m)


def pickup_top_outliers(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M, k: int = 5
) -> DataFrame:
    return exact.top_outliers(exact.exact_outliers(pickup_points(spark, tables_dir), d, m), k)


def pickup_mild_outliers(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    """Uncertain points that are exact outliers: ``id, x, y, neighbors``."""
    pts = pickup_points(spark, tables_dir)
    labels = grid.classify_points(pts, d, m).where(F.col("label") == grid.UNCERTAIN)
    outliers = exact.exact_outliers(pts, d, m)
    return outliers.join(labels.select("id"), "id", "left_semi").select(
        "id", "x", "y", "neighbors"
    )


def label_agreement(points: DataFrame, d: float, m: int) -> DataFrame:
    labels = grid.classify_points(points, d, m)
    outliers = exact.exact_outliers(points, d, m).select("id", F.lit(1).alias("_exact"))
    counts = (
        labels.join(outliers, "id", "left")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_points"), F.count("_exact").alias("n_exact_outliers"))
    )
    spark = points.sparkSession
    every = spark.createDataFrame(
        [(grid.SURE,), (grid.UNCERTAIN,), (grid.NON_OUTLIER,)], "label string"
    )
    return every.join(counts, "label", "left").select(
        "label",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_exact_outliers", F.lit(0)).cast("long").alias("n_exact_outliers"),
    )


def pickup_outlier_agreement(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return label_agreement(pickup_points(spark, tables_dir), d, m)


def outlier_counts(points: DataFrame, d: float, m: int) -> DataFrame:
    """One row: ``n_points, exact_outliers, sure_outliers, uncertain_points``."""
    coords = checkpoint(exact.weighted_coordinates(points))
    n = coords.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("n_points"))
    ex = exact.outlier_total(exact.sparse_coordinates(coords, d, m))
    hoods = grid.cell_neighborhoods(grid.cell_counts(coords, d, weight="w"))
    approx = grid.class_totals(hoods, m)
    return n.crossJoin(ex).crossJoin(approx).select(
        "n_points", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def pickup_outlier_report(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    return outlier_counts(pickup_points(spark, tables_dir), d, m)


SWEEP_D = (0.005, 0.01, 0.02, 0.04)
SWEEP_M = (3, 10, 50)


def outlier_sweep_over(points: DataFrame, ds=SWEEP_D, ms=SWEEP_M) -> DataFrame:
    """Exact and grid counts for every (D, M) pair: ``d, m, n_points, exact_outliers, ...``.

    Per D, ball counts are computed once for the candidates of the largest M, which include the
    candidates of every smaller M; the grid table is built once and summed per M.
    """
    spark = points.sparkSession
    mtab = spark.createDataFrame([(int(m),) for m in ms], "m int")
    coords = checkpoint(exact.weighted_coordinates(points))
    n = coords.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("n_points"))
    parts = []
    mmax = max(int(m) for m in ms)
    for d in ds:
        d = float(d)
        balls = exact.sparse_coordinates(coords, d, mmax)
        ex = (
            balls.crossJoin(F.broadcast(mtab))
            .where(F.col("neighbors") <= F.col("m"))
            .groupBy("m")
            .agg(F.sum("w").cast("long").alias("exact_outliers"))
        )
        hoods = grid.cell_neighborhoods(grid.cell_counts(coords, d, weight="w"))
        approx = (
            hoods.crossJoin(F.broadcast(mtab))
            .groupBy("m")
            .agg(
                F.coalesce(F.sum(F.when(F.col("n7") <= F.col("m"), F.col("size"))), F.lit(0))
                .cast("long").alias("sure_outliers"),
                F.coalesce(
                    F.sum(
                        F.when((F.col("n3") <= F.col("m")) & (F.col("n7") > F.col("m")),
                               F.col("size"))
                    ),
                    F.lit(0),
                ).cast("long").alias("uncertain_points"),
            )
        )
        parts.append(
            mtab.join(ex, "m", "left").join(approx, "m", "left").select(
                F.lit(d).alias("d"),
                "m",
                F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers"),
                F.coalesce("sure_outliers", F.lit(0)).cast("long").alias("sure_outliers"),
                F.coalesce("uncertain_points", F.lit(0)).cast("long").alias("uncertain_points"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(n).select(
        "d", "m", "n_points", "exact_outliers", "sure_outliers", "uncertain_points"
    )


def pickup_outlier_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlier_sweep_over(pickup_points(spark, tables_dir))


def daily_outlier_counts(points: DataFrame, d: float, m: int) -> DataFrame:
    """Per ``day`` group, each day its own point set."""
    by = ("day",)
    coords = checkpoint(exact.weighted_coordinates(points, by))
    n = coords.groupBy("day").agg(F.sum("w").cast("long").alias("n_points"))
    ex = exact.outlier_total(exact.sparse_coordinates(coords, d, m, by), by)
    cells = grid.cell_counts(coords, d, by=by, weight="w")
    approx = grid.class_totals(grid.cell_neighborhoods(cells, by=by), m, by=by)
    return n.join(ex, "day", "left").join(approx, "day", "left").select(
        "day",
        "n_points",
        F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers"),
        F.coalesce("sure_outliers", F.lit(0)).cast("long").alias("sure_outliers"),
        F.coalesce("uncertain_points", F.lit(0)).cast("long").alias("uncertain_points"),
    )


def pickup_daily_outliers(
    spark: SparkSession, tables_dir: str, d: float = D, m: int = M
) -> DataFrame:
    pts = clean_pickups_with(load(spark, tables_dir, "pickups"), "picked_at").select(
        "id", "x", "y", F.to_date("picked_at").alias("day")
    )
    return daily_outlier_counts(pts, d, m)


_POINTS = (
    "p AS (SELECT pickup_id AS id, lon AS x, lat AS y FROM pickups "
    "WHERE isfinite(lon) AND isfinite(lat))"
)
_LAMBDA = "(0.02::DOUBLE / (2 * sqrt(2::DOUBLE)))"
_CELLS = (
    f"c AS (SELECT floor(x / {_LAMBDA})::BIGINT AS i, floor(y / {_LAMBDA})::BIGINT AS j, "
    "count(*)::BIGINT AS size FROM p GROUP BY 1, 2)"
)
_HOODS = (
    "h AS (SELECT a.i, a.j, a.size, "
    "sum(b.size) FILTER (WHERE abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1)::BIGINT AS n3, "
    "sum(b.size)::BIGINT AS n7 FROM c a JOIN c b "
    "ON b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3 "
    "GROUP BY a.i, a.j, a.size)"
)
_BALLS = (
    "b AS (SELECT a.id, a.x, a.y, count(*)::BIGINT AS neighbors FROM p a JOIN p q "
    "ON q.x BETWEEN a.x - 0.0201 AND a.x + 0.0201 "
    "AND (a.x - q.x) * (a.x - q.x) + (a.y - q.y) * (a.y - q.y) <= 0.02::DOUBLE * 0.02::DOUBLE "
    "GROUP BY a.id, a.x, a.y)"
)

CLEAN_PICKUPS_SQL = f"WITH {_POINTS} SELECT id, x, y FROM p"

PICKUP_REJECTS_SQL = """
SELECT pickup_id, picked_at, lon, lat, base,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'missing' ELSE 'not_finite' END AS reason
FROM pickups
WHERE NOT coalesce(isfinite(lon) AND isfinite(lat), false)
"""

POINT_COUNT_SQL = f"WITH {_POINTS} SELECT count(*)::BIGINT AS n_points FROM p"

PARTITION_POINTS_SQL = f"WITH {_POINTS} SELECT id, x, y, (((id % 16) + 16) % 16)::INTEGER AS bucket FROM p"

CELL_COUNTS_SQL = f"WITH {_POINTS}, {_CELLS} SELECT i, j, size FROM c"

TRUNC_CELL_COUNTS_SQL = (
    f"WITH {_POINTS} SELECT trunc(x / {_LAMBDA})::BIGINT AS i, trunc(y / {_LAMBDA})::BIGINT AS j, "
    "count(*)::BIGINT AS size FROM p GROUP BY 1, 2"
)

CELL_NEIGHBORHOODS_SQL = f"WITH {_POINTS}, {_CELLS}, {_HOODS} SELECT i, j, size, n3, n7 FROM h"

CLASSIFY_POINTS_SQL = f"""
WITH {_POINTS}, {_CELLS}, {_HOODS}
SELECT p.id, p.x, p.y, h.i, h.j,
       CASE WHEN h.n7 <= 10 THEN 'sure_outlier' WHEN h.n3 <= 10 THEN 'uncertain'
            ELSE 'non_outlier' END AS label
FROM p JOIN h ON floor(p.x / {_LAMBDA})::BIGINT = h.i AND floor(p.y / {_LAMBDA})::BIGINT = h.j
"""

APPROX_OUTLIER_SUMMARY_SQL = f"""
WITH {_POINTS}, {_CELLS}, {_HOODS}
SELECT coalesce(sum(size) FILTER (WHERE n7 <= 10), 0)::BIGINT AS sure_outliers,
       coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0)::BIGINT AS uncertain_points
FROM h
"""

TRUNC_OUTLIER_SUMMARY_SQL = APPROX_OUTLIER_SUMMARY_SQL.replace(
    f"floor(x / {_LAMBDA})", f"trunc(x / {_LAMBDA})"
).replace(f"floor(y / {_LAMBDA})", f"trunc(y / {_LAMBDA})")

SMALLEST_CELLS_SQL = f"""
WITH {_POINTS}, {_CELLS}
SELECT row_number() OVER (ORDER BY size, i, j)::INTEGER AS rank, i, j, size
FROM c ORDER BY size, i, j LIMIT 5
"""

NEIGHBOR_COUNTS_SQL = f"WITH {_POINTS}, {_BALLS} SELECT id, x, y, neighbors FROM b"

NEIGHBOR_QUANTILES_SQL = f"""
WITH {_POINTS}, {_BALLS},
c AS (SELECT base, neighbors, row_number() OVER (PARTITION BY base ORDER BY neighbors) AS place,
             count(*) OVER (PARTITION BY base) AS n
      FROM b JOIN pickups ON id = pickup_id)
SELECT base, any_value(n)::BIGINT AS n_points,
       min(neighbors) FILTER (WHERE place * 1000 >= n)::BIGINT AS p0_1,
       min(neighbors) FILTER (WHERE place * 100 >= n)::BIGINT AS p1,
       min(neighbors) FILTER (WHERE place * 20 >= n)::BIGINT AS p5,
       min(neighbors) FILTER (WHERE place * 10 >= n)::BIGINT AS p10,
       min(neighbors) FILTER (WHERE place * 2 >= n)::BIGINT AS p50
FROM c GROUP BY base
"""

EXACT_OUTLIERS_SQL = f"WITH {_POINTS}, {_BALLS} SELECT id, x, y, neighbors FROM b WHERE neighbors <= 10"

TOP_OUTLIERS_SQL = f"""
WITH {_POINTS}, {_BALLS},
o AS (SELECT * FROM b WHERE neighbors <= 10)
SELECT row_number() OVER (ORDER BY neighbors, x, y, id)::INTEGER AS rank, id, x, y, neighbors,
       (SELECT count(*) FROM o)::BIGINT AS n_outliers
FROM o ORDER BY neighbors, x, y, id LIMIT 5
"""

MILD_OUTLIERS_SQL = f"""
WITH {_POINTS}, {_CELLS}, {_HOODS}, {_BALLS}
SELECT b.id, b.x, b.y, b.neighbors
FROM b JOIN h ON floor(b.x / {_LAMBDA})::BIGINT = h.i AND floor(b.y / {_LAMBDA})::BIGINT = h.j
WHERE b.neighbors <= 10 AND h.n3 <= 10 AND h.n7 > 10
"""

OUTLIER_AGREEMENT_SQL = f"""
WITH {_POINTS}, {_CELLS}, {_HOODS}, {_BALLS},
l AS (SELECT CASE WHEN h.n7 <= 10 THEN 'sure_outlier' WHEN h.n3 <= 10 THEN 'uncertain'
                  ELSE 'non_outlier' END AS label, b.neighbors <= 10 AS is_out
      FROM b JOIN h ON floor(b.x / {_LAMBDA})::BIGINT = h.i AND floor(b.y / {_LAMBDA})::BIGINT = h.j),
k(label) AS (VALUES ('sure_outlier'), ('uncertain'), ('non_outlier'))
SELECT k.label, count(l.label)::BIGINT AS n_points,
       count(l.label) FILTER (WHERE l.is_out)::BIGINT AS n_exact_outliers
FROM k LEFT JOIN l ON k.label = l.label GROUP BY k.label
"""

OUTLIER_REPORT_SQL = f"""
WITH {_POINTS}, {_CELLS}, {_HOODS}, {_BALLS}
SELECT (SELECT count(*) FROM p)::BIGINT AS n_points,
       (SELECT count(*) FROM b WHERE neighbors <= 10)::BIGINT AS exact_outliers,
       (SELECT coalesce(sum(size) FILTER (WHERE n7 <= 10), 0) FROM h)::BIGINT AS sure_outliers,
       (SELECT coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0) FROM h)::BIGINT
           AS uncertain_points
"""

DAILY_OUTLIER_SUMMARY_SQL = f"""
WITH p AS (SELECT pickup_id AS id, lon AS x, lat AS y, CAST(picked_at AS DATE) AS day
           FROM pickups WHERE isfinite(lon) AND isfinite(lat)),
c AS (SELECT day, floor(x / {_LAMBDA})::BIGINT AS i, floor(y / {_LAMBDA})::BIGINT AS j,
             count(*)::BIGINT AS size FROM p GROUP BY 1, 2, 3),
h AS (SELECT a.day, a.i, a.j, a.size,
             sum(b.size) FILTER (WHERE abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1) AS n3,
             sum(b.size) AS n7
      FROM c a JOIN c b ON a.day = b.day
       AND b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
      GROUP BY a.day, a.i, a.j, a.size),
b AS (SELECT a.id, a.day, count(*) AS neighbors FROM p a JOIN p q
      ON a.day = q.day AND q.x BETWEEN a.x - 0.0201 AND a.x + 0.0201
     AND (a.x - q.x) * (a.x - q.x) + (a.y - q.y) * (a.y - q.y) <= 0.02::DOUBLE * 0.02::DOUBLE
      GROUP BY a.id, a.day),
n AS (SELECT day, count(*) AS n_points FROM p GROUP BY day),
e AS (SELECT day, count(*) FILTER (WHERE neighbors <= 10) AS exact_outliers FROM b GROUP BY day),
g AS (SELECT day, coalesce(sum(size) FILTER (WHERE n7 <= 10), 0) AS sure_outliers,
             coalesce(sum(size) FILTER (WHERE n3 <= 10 AND n7 > 10), 0) AS uncertain_points
      FROM h GROUP BY day)
SELECT n.day, n.n_points::BIGINT AS n_points, e.exact_outliers::BIGINT AS exact_outliers,
       g.sure_outliers::BIGINT AS sure_outliers, g.uncertain_points::BIGINT AS uncertain_points
FROM n JOIN e ON n.day = e.day JOIN g ON n.day = g.day
"""
