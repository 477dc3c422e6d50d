"""Outliers at upload time equal a brute force for any batches, order, restart and replay."""

import random

from rarepoint.streaming import arrivals


def test_outliers_at_upload_for_any_batches(spark, scratch):
    # Made-up pickups: a busy spot, a thin ring around it that fills up late, strays and broken fixes.
    draw = random.Random(4)
    rows = []
    for i in range(1200):
        wide = 0.4 if i % 3 else 3.0
        rows.append((i - 50, round(draw.gauss(0, wide), 2), round(draw.gauss(0, wide), 2)))
    rows += [(5000, None, 1.0), (5001, float("nan"), 1.0), (5002, 0.0, 0.0), (5003, 90.0, 90.0)]
    points = [r for r in rows if r[0] not in (5000, 5001)]
    want = {}
    for i, x, y in points:
        near = sum(q <= i and (x - a) * (x - a) + (y - b) * (y - b) <= 0.25 for q, a, b in points)
        if near <= 4:
            want[i] = near
    mixed = draw.sample(rows, len(rows))
    for name, parts in {
        "in-order": [rows[:500], rows[500:]],
        "mixed": [mixed[:700], mixed[600:900], mixed[900:]],
    }.items():
        src = f"{scratch}/{name}"
        for k, part in enumerate(parts):
            df = spark.createDataFrame(part, "pickup_id long, lon double, lat double")
            df.coalesce(1).write.mode("append").parquet(src)
            if k != 1 or k == len(parts) - 1:  # stops after the first part and goes on from there
                found = arrivals.stream_new_outliers(spark, src, f"{src}-work", 0.5, 4, 1)
        assert {r["id"]: r["neighbors"] for r in found.collect()} == want
        if name == "in-order":
            assert spark.read.parquet(f"{src}-work/points").count() < len(points)
