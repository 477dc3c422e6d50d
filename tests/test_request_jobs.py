"""Jobs of the run-request table and the clustering reports, against brute force on made-up tables."""

import hashlib
import math
import random
from collections import Counter

import pytest
from helpers import ball_counts, traversal

from rarepoint.plans import clustering, pickup_outliers

SPREAD = 0.5


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up points with repeated ones, a feed with gaps and late rows, and good and bad requests."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(3)
    points = [(round(draw.gauss(0, SPREAD), 2), round(draw.gauss(0, SPREAD), 2)) for _ in range(300)]
    points += points[:20]
    lines = [("a.csv", k, f"{x},{y}") for k, (x, y) in enumerate(points)]
    lines += [("a.csv", 900, "x,y"), ("a.csv", 901, "")] + [("same.csv", k, "1,1") for k in range(5)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        f"{folder}/point_lines.parquet"
    )
    feed = [(3 * k, min(int(draw.expovariate(0.4)), 9)) for k in range(400)]
    rows = [(seq, str(item), None) for seq, item in feed] + [(1, "junk", None)]
    draw.shuffle(rows)
    spark.createDataFrame(rows, "seq long, item string, arrived_at timestamp_ntz").write.parquet(
        f"{folder}/item_stream.parquet"
    )
    requests = [
        (1, "outliers", ["a.csv", "0.3", "10", "4", "2"]),
        (2, "outliers", ["a.csv", "0.1", "3", "0", "2"]),
        (3, "outliers", ["none.csv", "0.1", "3", "5", "2"]),
        (4, "kcenter_outliers", ["a.csv", "5", "12", "4"]),
        (5, "kcenter_outliers", ["same.csv", "5", "3", "2"]),
        *[(10 + k, "frequent_items", [str(n), "0.2", "0.05", "0.1", "9"]) for k, n in
          enumerate([1, 50, 51, 399, 400, 5000])],
        (20, "frequent_items", ["50", "0.01", "0.005", "0.1", "9"]),
    ]
    spark.createDataFrame(requests, "request_id long, program string, argv array<string>").write.parquet(
        f"{folder}/run_requests.parquet"
    )
    pickups = [(k, x, y) for k, (x, y) in enumerate(points)] + [(999, None, 1.0)]
    spark.createDataFrame(pickups, "pickup_id long, lon double, lat double").write.parquet(
        f"{folder}/pickups.parquet"
    )
    return folder, points, feed


def grid_totals(points, d, m):
    side = d / (2 * math.sqrt(2))
    cells = Counter((math.floor(x / side), math.floor(y / side)) for x, y in points)
    around = lambda i, j, r: sum(
        cells.get((i + a, j + b), 0) for a in range(-r, r + 1) for b in range(-r, r + 1)
    )
    labels = Counter()
    for (i, j), n in cells.items():
        near, far = around(i, j, 1), around(i, j, 3)
        labels["sure" if far <= m else "unsure" if near <= m else "no"] += n
    return labels["sure"], labels["unsure"]


def two_round_centers(points, k, l):
    rows = [(i, *p) for i, p in enumerate(points)]
    core = [i for b in range(l) for i in traversal([r for r in rows if r[0] % l == b], k)]
    return traversal([rows[i] for i in core], k)


def nearest(points, centers):
    return [min((math.dist(p, points[c]), rank) for rank, c in enumerate(centers, 1)) for p in points]


def test_clustering_reports(spark, tables):
    folder, points, _ = tables
    centers = two_round_centers(points, 12, 4)
    near = nearest(points, centers)
    sizes = clustering.pickup_cluster_sizes(spark, folder, k=12, l=4).collect()
    ranks = Counter(rank for _, rank in near)
    assert {(r["center_rank"], r["center_id"], r["n_points"]) for r in sizes} == {
        (rank, centers[rank - 1], n) for rank, n in ranks.items()
    }
    far = clustering.pickup_farthest_points(spark, folder, k=12, l=4, top=5).orderBy("rank").collect()
    want = sorted((-d, k) for k, (d, _) in enumerate(near))[:5]
    assert [r["id"] for r in far] == [k for _, k in want]
    exact = clustering.pickup_auto_radius_exact(spark, folder, m=5, k=12, l=4).first()
    assert exact["exact_outliers"] == int((ball_counts(points, exact["radius"]) <= 5).sum())
    swept = clustering.pickup_kcenter_sweep(spark, folder, ks=(3, 12, 1000), l=4, m=5).collect()
    for row in swept[:2]:
        radius = max(nearest(points, two_round_centers(points, row["k"], 4)))[0]
        assert row["radius"] == pytest.approx(radius)
        assert tuple(row)[2:] == grid_totals(points, row["radius"], 5)
    assert tuple(swept[2]) == (1000, 0.0, None, None)
    with pytest.raises(ValueError):
        clustering.pickup_auto_radius_outliers(spark, folder, k=1000)


def test_outlier_sweep(spark, tables):
    folder, points, _ = tables
    pickups = pickup_outliers.pickup_points(spark, folder)
    rows = pickup_outliers.outlier_sweep_over(pickups, (0.1, 0.3), (3, 10)).collect()
    assert {tuple(r) for r in rows} == {
        (d, m, len(points), int((ball_counts(points, d) <= m).sum()), *grid_totals(points, d, m))
        for d in (0.1, 0.3) for m in (3, 10)
    }


def test_feed_is_not_shuffled_by_band(spark):
    from rarepoint.operators.prefixes import PrefixSummaries

    feed = spark.range(200).selectExpr("id AS seq", "id % 7 AS item")
    requests = spark.createDataFrame([(1, 50, 5, 9.0), (2, 150, 5, 9.0)], "request_id long, n long, m long, r double")
    found = PrefixSummaries(feed, requests)
    assert {r["item"]: r["freq"] for r in found.histogram().where("request_id = 1").collect()} == {
        k: len(range(k, 50, 7)) for k in range(7)
    }
    assert "BroadcastHashJoin [band" in found.histogram()._jdf.queryExecution().executedPlan().toString()
    sampled = found.reservoir()._jdf.queryExecution().optimizedPlan().toString()
    assert sampled.count("strategy=broadcast") >= 2
