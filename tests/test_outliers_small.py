"""Grid and exact outliers on small hand-made point sets with known answers."""

import pytest
from hypothesis import strategies as st
from rarepoint.operators import grid

# Nine points: a dense corner, an isolated pair exactly D apart, a lone far point.
POINTS_A = [(0.1, 0.1), (0.2, 0.2), (0.3, 0.1), (0.1, 0.3), (0.9, 0.1), (1.35, 1.35),
            (5.0, 5.0), (5.0, 6.0), (-3.0, -3.0)]


def frame(spark, pts):
    return spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double"
    )


def test_smallest_cells_ties_by_index(spark):
    cells = grid.cell_counts(frame(spark, POINTS_A), 1.0)
    got = [(r["i"], r["j"]) for r in grid.smallest_cells(cells, 3).collect()]
    assert got == [(-9, -9), (2, 0), (3, 3)]


coords = st.lists(
    st.tuples(st.integers(-40, 40), st.integers(-40, 40)), min_size=1, max_size=60
)


def test_daily_counts_are_those_of_each_day_alone(spark):
    from rarepoint.plans.pickup_outliers import daily_outlier_counts

    # Made-up points on a coarse lattice, so that many share a coordinate.
    rows = [(i, (i * 7 % 23) / 4, (i * i % 19) / 4, "ab"[i % 3 == 0]) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, x double, y double, day string")
    got = {r["day"]: tuple(r)[1:] for r in daily_outlier_counts(df, 0.6, 3).collect()}
    for day in "ab":
        pts = [(x, y) for _, x, y, d in rows if d == day]
        near = [sum((x - a) ** 2 + (y - b) ** 2 <= 0.6 * 0.6 for a, b in pts) for x, y in pts]
        grids = grid.approx_outlier_summary(df.where(df["day"] == day), 0.6, 3).first()
        assert got[day] == (len(pts), sum(n <= 3 for n in near), *grids)
