"""Small helpers shared by the tests: DuckDB comparison and brute-force references."""

import duckdb
import numpy as np

TABLES = ["pickups", "point_lines", "item_stream", "run_requests", "events", "embeddings"]


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def same_rows(spark_df, duck_df):
    a = spark_df.toPandas()
    cols = list(a.columns)
    assert cols == list(duck_df.columns)
    a = a.astype(str).sort_values(cols).reset_index(drop=True)
    b = duck_df.astype(str).sort_values(cols).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.values == b.values).all()


def ball_counts(xy, d):
    """Brute force: for each point, the points within distance d, itself included."""
    xy = np.asarray(xy, dtype=float)
    dx = xy[:, None, 0] - xy[None, :, 0]
    dy = xy[:, None, 1] - xy[None, :, 1]
    return (dx * dx + dy * dy <= d * d).sum(axis=1)


def traversal(points, k):
    """Brute-force farthest-first traversal over (id, coords...) tuples; returns ids."""
    pts = sorted(points)
    best = [float("inf")] * len(pts)
    picks = []
    cur = 0
    while pts:
        picks.append(pts[cur][0])
        c = pts[cur][1:]
        for i, p in enumerate(pts):
            dd = sum((a - b) * (a - b) for a, b in zip(p[1:], c))
            best[i] = min(best[i], dd)
        if len(picks) >= k:
            break
        mx = max(best)
        if not mx > 0:
            break
        cur = best.index(mx)
    return picks
