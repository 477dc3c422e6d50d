"""Frequent items on tables and streams: exact answers, sampling laws, batch and restart
invariance."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

from rarepoint.operators import frequent
from rarepoint.operators.frequent import FrequencyParams
from rarepoint.plans import frequent_items as fi
from rarepoint.streaming import cells, items

ITEMS_D = [7, 3, 7, 5, 7, 3, 9, 7, 3, 7, 9, 9]


def occ_frame(spark, seq_items):
    return spark.createDataFrame(list(seq_items), "seq long, item long")


def test_sampling_laws(spark):
    occ = occ_frame(spark, [(s, s % 13) for s in range(1, 2001)])
    truth = {r["item"]: r["freq"] for r in frequent.item_histogram(occ).collect()}
    est = {r["item"]: r["est_freq"] for r in frequent.sticky_counts(occ, 50.0).collect()}
    assert all(1 <= v <= truth[k] for k, v in est.items())
    exact = {r["item"]: r["est_freq"] for r in frequent.sticky_counts(occ, 1e9).collect()}
    assert exact == truth
    sample = frequent.reservoir_sample(occ, 15).collect()
    assert len(sample) == 15 and len({r["seq"] for r in sample}) == 15
    assert frequent.reservoir_sample(occ_frame(spark, [(1, 4)]), 15).count() == 1


def test_reservoir_is_uniform_over_seeds(spark):
    occ = occ_frame(spark, [(s, s) for s in range(1, 41)])
    hits = {}
    seeds = 120
    for seed in range(seeds):
        for r in frequent.reservoir_sample(occ, 4, seed).collect():
            hits[r["seq"]] = hits.get(r["seq"], 0) + 1
    # Each position is expected 4/40 * 120 = 12 times.
    assert all(hits.get(s, 0) < 30 for s in range(1, 41))
    assert len(hits) > 30


def _split(spark, df, folder, parts):
    rows = df.orderBy("seq").collect()
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{k}")
    return [f"{folder}/part{k}" for k in range(parts)]


def _feed_folder(spark, data_root, scratch, parts):
    feed = spark.read.parquet(os.path.join(data_root, "odd", "item_stream.parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    dirs = _split(spark, feed, os.path.join(scratch, "stage"), parts)
    return feed, src, dirs


def _add(src, folder, k):
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(src, f"f{k}-{name}"))


def test_stream_summaries_match_tables_across_batches_and_restart(spark, data_root, scratch):
    feed, src, dirs = _feed_folder(spark, data_root, scratch, 3)
    tables = os.path.join(data_root, "odd")
    occ = fi.feed_occurrences(spark, tables)
    params = FrequencyParams()
    _add(src, dirs[0], 0)
    work = os.path.join(scratch, "work")
    items.stream_item_histogram(spark, src, work, max_files_per_trigger=1)
    _add(src, dirs[1], 1)
    _add(src, dirs[2], 2)
    hist = items.stream_item_histogram(spark, src, work, max_files_per_trigger=1)
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, frequent.item_histogram(occ).collect()))
    sample = items.stream_reservoir_sample(spark, src, os.path.join(scratch, "res"), params, 1)
    want = frequent.reservoir_sample(occ, params.m, params.seed)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, want.collect()))
    n = occ.count()
    sticky = items.stream_sticky_counts(spark, src, os.path.join(scratch, "st"), n, params, 1)
    want = frequent.sticky_counts(occ, params.r, params.seed, n=n)
    assert sorted(map(tuple, sticky.collect())) == sorted(map(tuple, want.collect()))
    ingested, rejects = items.ingest_item_feed(spark, src, os.path.join(scratch, "in"), 1)
    assert ingested.count() == n
    assert rejects.count() == fi.feed_rejects(spark, tables).count()


def test_late_rows_take_their_place_among_the_first_n(spark, scratch):
    # Made-up feed: positions 11 to 20 arrive first, 1 to 10 after them, and one file comes twice.
    early, late = [(s, "7") for s in range(11, 21)], [(s, "3") for s in range(1, 11)]
    for name, batches in {"late": [early, late], "replayed": [early, late, early]}.items():
        src = os.path.join(scratch, name)
        for k, rows in enumerate(batches):
            df = spark.createDataFrame(rows, "seq long, item string")
            df = df.selectExpr("*", "timestamp_ntz'2026-04-06 08:00:00' AS arrived_at")
            df.coalesce(1).write.mode("append").parquet(src)
        for n, want in ((10, {3: 10}), (14, {3: 10, 7: 4}), (50, {3: 10, 7: 10})):
            report, sizes = items.stream_frequent_items(
                spark, src, os.path.join(scratch, f"{name}-{n}"), n=n, max_files_per_trigger=1
            )
            assert {r["item"] for r in report.where("method = 'exact'").collect()} == set(want)
            found = {r["method"]: (r["structure_size"], r["n_reported"]) for r in sizes.collect()}
            assert found["exact"] == (len(want), len(want))
            assert found["reservoir"][0] == 15


def test_frequent_periods_for_any_batches(spark, scratch):
    # Made-up feed over 40 minutes, two of them empty, with late rows and a run of rows delivered twice.
    draw = random.Random(8)
    start = datetime(2026, 4, 6, 8)
    rows = []
    for seq in range(-500, 3000):
        minute = draw.choice([m for m in range(40) if m not in (11, 30)])
        item = 7 if minute % 9 < 5 and draw.random() < 0.3 else 3 if minute > 20 and draw.random() < 0.2 else seq
        rows.append((seq * 50, f" {item}", start + timedelta(minutes=minute, seconds=draw.randrange(60))))
    rows += [(7, "junk", start)]
    counts = Counter((at.replace(second=0), int(item)) for _, item, at in rows[:-1])
    totals = Counter(at.replace(second=0) for _, _, at in rows[:-1])
    want, runs = [], {}
    for (minute, item), n in sorted(counts.items()):
        if n >= 0.07 * totals[minute]:
            run = runs.get(item)
            if run and run[2] == minute - timedelta(minutes=1):
                run[2:] = [minute, run[3] + n]
            else:
                runs[item] = [item, minute, minute, n]
                want.append(runs[item])
    assert len(want) > 8
    src = os.path.join(scratch, "src")
    schema = "seq long, item string, arrived_at timestamp_ntz"
    draw.shuffle(rows)
    for k, part in enumerate([rows[:1500], rows[1400:2000], rows[2000:] + rows[:300]]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        if k != 1:  # stops after the first part and goes on from its checkpoint
            found = items.stream_frequent_periods(spark, src, f"{scratch}/work", max_files_per_trigger=1)
    assert sorted(map(list, found.collect())) == sorted(want)


def test_stream_cells_match_table(spark, data_root, scratch):
    pickups = spark.read.parquet(os.path.join(data_root, "odd", "pickups.parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = pickups.orderBy("pickup_id").collect()
    half = len(rows) // 2
    for k, chunk in enumerate([rows[:half], rows[half:]]):
        spark.createDataFrame(chunk, pickups.schema).coalesce(1).write.parquet(f"{scratch}/p{k}")
        _add(src, f"{scratch}/p{k}", k)
    from rarepoint.operators import grid
    from rarepoint.sources.pickups import clean_pickups

    got = cells.stream_cell_counts(spark, src, os.path.join(scratch, "c"), max_files_per_trigger=1)
    want = grid.cell_counts(clean_pickups(pickups), 0.02)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    s = cells.stream_outlier_summary(spark, src, os.path.join(scratch, "s"), max_files_per_trigger=1)
    assert s.collect() == grid.approx_outlier_summary(clean_pickups(pickups), 0.02, 10).collect()
