"""Regions of points and components of links against brute force."""

import random

from helpers import ball_counts
from rarepoint.operators.components import components
from rarepoint.operators.regions import regions


def brute_force(points, d, m):
    counts = ball_counts([p[1:] for p in points], d) if points else []
    core = [p for p, n in zip(points, counts, strict=True) if n > m]
    left, found = set(core), []
    while left:
        region, edge = [], [left.pop()]
        while edge:
            p = edge.pop()
            region.append(p)
            near = {q for q in left if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= d * d}
            left -= near
            edge += near
        ids, xs, ys = zip(*region, strict=True)
        found.append((min(ids), len(ids), min(xs), max(xs), min(ys), max(ys)))
    return sorted(found)


def test_regions_match_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(25):  # crowded spots, some of them just within reach of each other
        x, y = rnd.uniform(-3, 3), rnd.uniform(-3, 3)
        rows += [(x + rnd.gauss(0, 0.08), y + rnd.gauss(0, 0.08)) for _ in range(rnd.randrange(2, 50))]
    rows += [(5 + k * 0.25, 5.0) for k in range(40)] * 3  # a long chain of repeated coordinates
    rows += [(-7.0, -7.0)] * 30 + [(-7.0, -6.75)] * 30  # exactly D apart
    rows += [(rnd.uniform(-9, 9), rnd.uniform(-9, 9)) for _ in range(60)]
    rnd.shuffle(rows)
    points = [(3 * k + 7, x, y) for k, (x, y) in enumerate(rows)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    for m in (0, 3, 8):
        assert sorted(map(tuple, regions(df, 0.25, m).collect())) == brute_force(points, 0.25, m)
    assert regions(df.limit(0), 0.25, 3).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 75)] + [(500, k) for k in range(100, 130)] + [(7, 7), (9, 8), (8, 9)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {k: 10 for k in range(11, 76)} | {k: 100 for k in (*range(101, 130), 500)} | {9: 8}
    assert {r["node"]: r["root"] for r in found} == want and len(found) == len(want)
