"""Farthest-first traversal and two-round k-center against a brute-force traversal."""

import math

from helpers import traversal
from rarepoint.operators import kcenter

POINTS_C = [(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 10.0, 0.0), (3, 10.0, 1.0), (4, 0.0, 10.0), (5, 5.0, 5.0)]


def frame(spark, pts):
    return spark.createDataFrame(pts, "id long, x double, y double")


def test_traversal_order_ties_and_stop(spark):
    df = frame(spark, POINTS_C)
    assert [r["id"] for r in kcenter.farthest_first(df, 3).orderBy("rank").collect()] == [0, 3, 4]
    nine = [r["id"] for r in kcenter.farthest_first(df, 9).orderBy("rank").collect()]
    assert nine == [0, 3, 4, 5, 1, 2]
    core = kcenter.kcenter_coreset(df, 2, 2).orderBy("bucket", "rank").collect()
    assert [(r["bucket"], r["id"]) for r in core] == [(0, 0), (0, 2), (1, 1), (1, 3)]
    centers = kcenter.kcenter_centers(df, 2, 2).orderBy("rank").collect()
    assert [r["id"] for r in centers] == [0, 3]
    r = kcenter.radius(kcenter.assign_centers(df, kcenter.kcenter_centers(df, 2, 2))).collect()[0]
    assert r["radius"] == 10.0
    r3 = kcenter.radius(kcenter.assign_centers(df, kcenter.farthest_first(df, 3))).collect()[0]
    assert math.isclose(r3["radius"], math.sqrt(41))


def test_duplicates_give_one_center(spark):
    df = frame(spark, [(i, 2.0, 3.0) for i in range(5)])
    assert kcenter.farthest_first(df, 4).count() == 1


def test_picks_do_not_depend_on_how_points_are_dealt_out(spark):
    import random

    rnd = random.Random(7)
    pts = [(i * 3 + 1, rnd.uniform(-5, 5), rnd.uniform(-5, 5)) for i in range(120)]
    df = frame(spark, pts)
    a = kcenter.kcenter_coreset(df, 6, 3).orderBy("bucket", "rank").collect()
    split = kcenter.farthest_first(kcenter.buckets(df.repartition(7), 3), 6, "bucket", part_points=10)
    assert split.orderBy("bucket", "rank").collect() == a
    for bucket in range(3):
        want = traversal([p for p in pts if p[0] % 3 == bucket], 6)
        assert [r["id"] for r in a if r["bucket"] == bucket] == want
    one = kcenter.kcenter_centers(df, 8, 1).orderBy("rank").collect()
    assert [r["id"] for r in one] == traversal(pts, 8)


def test_assignment_prefers_lower_rank_on_ties(spark):
    df = frame(spark, [(0, 0.0, 0.0), (1, 2.0, 0.0), (2, 1.0, 0.0)])
    centers = spark.createDataFrame([(1, 0, 0.0, 0.0), (2, 1, 2.0, 0.0)], "rank int, id long, x double, y double")
    got = {r["id"]: r["center_rank"] for r in kcenter.assign_centers(df, centers).collect()}
    assert got[2] == 1


def test_vectors(spark):
    import random

    rnd = random.Random(3)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(5)]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    got = [r["id"] for r in kcenter.farthest_first(df, 5, vector="vec").orderBy("rank").collect()]
    assert got == traversal([(i, *v) for i, v in rows], 5)


def test_daily_radius_matches_per_day_brute_force(spark):
    import random
    from datetime import date

    from rarepoint.plans.clustering import daily_radius

    rnd = random.Random(11)
    days = [date(2026, 3, 2), date(2026, 3, 3)]
    rows = [(i, rnd.uniform(-3, 3), rnd.uniform(-3, 3), days[i % 2]) for i in range(80)]
    # A repeated coordinate and a lone far point on the second day.
    rows += [(200, 1.0, 1.0, days[1]), (201, 1.0, 1.0, days[1]), (202, 40.0, -40.0, days[1])]
    df = spark.createDataFrame(rows, "id long, x double, y double, day date")
    got = {r["day"]: (r["n_points"], r["radius"]) for r in daily_radius(df, 4, 3).collect()}
    for day in days:
        pts = [(i, x, y) for i, x, y, d in rows if d == day]
        core = []
        for b in range(3):
            picked = traversal([p for p in pts if p[0] % 3 == b], 4)
            core += [p for p in pts if p[0] in picked]
        centers = [p for p in pts if p[0] in traversal(core, 4)]
        want = max(min(math.dist(p[1:], c[1:]) for c in centers) for p in pts)
        assert got[day][0] == len(pts)
        assert math.isclose(got[day][1], want)


def test_traversal_in_parts_of_crowded_points(spark):
    import random

    # Few distinct coordinates and many ties; ids beyond 2^53.
    rnd = random.Random(5)
    pts = [(2**53 + 3 * i, float(rnd.randrange(25)), float(rnd.randrange(25))) for i in range(2000)]
    pts += [(2**60 + i, 400.0, 400.0) for i in range(30)]
    df = frame(spark, pts).repartition(5)
    for k in (1, 40, 800):
        got = kcenter.farthest_first(df, k, part_points=150).orderBy("rank").collect()
        assert [r["id"] for r in got] == traversal(pts, k)


def test_a_pass_soon_drops_points_near_the_centers(monkeypatch):
    import numpy as np
    import pandas as pd

    draw = np.random.default_rng(5)
    spots = draw.uniform(-100, 100, (40, 2))
    xy = spots[draw.integers(0, 40, 20_000)] + draw.normal(0, 0.1, (20_000, 2))
    points = pd.DataFrame({"id": np.arange(20_000), "x": xy[:, 0], "y": xy[:, 1]})
    pool = points[points["id"] % 20 == 0].assign(parts=20, rank=0)
    guess = kcenter._Traversal(40, pool).guess(("x", "y"), None)
    compared, distances = [], kcenter._sq_dist
    monkeypatch.setattr(kcenter, "_sq_dist", lambda mat, c: compared.append(len(mat)) or distances(mat, c))
    find = kcenter._find_farthest({(): guess}, [], ("x", "y"), None, ["id", "x", "y"])
    found = pd.concat(find(points[k : k + 2000] for k in range(0, 20_000, 2000)))
    assert sum(compared) < 0.75 * 40 * len(points)
    first = found[found["step"] == 1].sort_values(["d2", "id"], ascending=[False, True]).iloc[0]
    assert first["id"] == traversal(points[["id", "x", "y"]].itertuples(index=False, name=None), 2)[1]
    assert found.groupby("step").size().max() <= kcenter.FARTHEST


def test_most_blocks_stay_closed():
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    # Made-up points in 900 small squares, a block each.
    draw = np.random.default_rng(2)
    blocks = [(i // 30 + draw.uniform(0, 0.9, 20), i % 30 + draw.uniform(0, 0.9, 20)) for i in range(900)]
    ids = [np.arange(20) * 900 + i for i in range(900)]
    rows = [pa.RecordBatch.from_pydict({"id": i, "x": x, "y": y}) for i, (x, y) in zip(ids, blocks, strict=True)]
    corners = [(i, x.min(), x.max(), y.min(), y.max()) for i, (x, y) in enumerate(blocks)]
    table = pd.DataFrame(corners, columns=["lowest", "x0", "x1", "y0", "y1"])
    opened = set()
    picks = kcenter.traverse_blocks(table, 12, lambda i: opened.add(i) or rows[i])
    points = [tuple(row.values()) for block in rows for row in block.to_pylist()]
    assert [pick[0] for pick in picks] == traversal(points, 12)
    assert len(opened) < 150
