"""K-center clustering by farthest-first traversal, and the clustering radius.

Traversal of a point set: start at the lowest id; then repeatedly pick the point whose squared
distance to its nearest chosen center is largest (lowest id on ties); stop after K picks or when
that largest distance is 0, so duplicates never become two centers.

Two-round clustering runs the traversal separately in each id bucket (round one, a coreset of at
most K*L points) and then over the union of the picks (round two). Its radius is the largest
distance from any point to its nearest final center (a 4-approximation of the optimum; plain
traversal is a 2-approximation).

The traversal is exact at any size. In the plane, points are stored in blocks that lie close together. One task per
group knows the corners of its blocks, which bound how far a block's points can be from the centers, and for each
pick it opens only blocks that may hold the farthest point. A bound never grows with further centers, so most
blocks stay closed.

Corners say little about vectors of many components. Their points are dealt into parts that a task can hold, and each
group's first part is traversed. A group of one part is done then. Otherwise these picks begin a small pool:
traversing the pool guesses all picks at once, and one pass over the points finds the farthest points after
every guessed pick. The guess holds up to the first pick that was not the farthest; that point and the others
found join the pool, and the next guess starts there. A pass soon drops most points: as the pool is part of the
points, one that is nearer to the centers than the last guessed pick is never the farthest.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarepoint.operators.blocks import in_z_order, read_block, write_blocks
from rarepoint.workdir import checkpoint, fresh_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most points that one task traverses.
PART_POINTS = 300_000
# Points that join the pool after each guessed pick.
FARTHEST = 8
# Points that a pass compares at a time, and centers after which it drops those that no longer count.
PASS_POINTS = 1 << 15
PASS_CENTERS = 8
# Points in a block, and blocks that a task keeps in memory, 100 KB each.
BLOCK_POINTS = 1 << 12
KEPT_BLOCKS = 256


def check_k(k: int, name: str = "K") -> int:
    k = int(k)
    if k < 1:
        raise ValueError(f"{name} must be at least 1, not {k}")
    return k


def buckets(points: DataFrame, l: int, out: str = "bucket") -> DataFrame:
    """Add ``bucket = id mod L`` as a non-negative int; it depends on the id alone."""
    l = check_k(l, "L")
    return points.withColumn(out, F.pmod(F.col("id"), F.lit(l)).cast("int"))


def _matrix(pdf: pd.DataFrame, coords: Sequence[str], vector: str | None) -> np.ndarray:
    if vector is not None:
        return np.stack(pdf[vector].to_numpy()).astype(np.float64, copy=False)
    return pdf[list(coords)].to_numpy(dtype=np.float64)


def _sq_dist(mat: np.ndarray, c: np.ndarray) -> np.ndarray:
    # Components are added left to right, the same order as the SQL form.
    acc = np.square(mat[:, 0] - c[0])
    for j in range(1, mat.shape[1]):
        acc += np.square(mat[:, j] - c[j])
    return acc


def traverse(mat: np.ndarray, k: int, centers: Sequence[np.ndarray] = ()) -> list[int]:
    """Positions of the next picks, in pick order, until there are ``k`` centers with those given.

    The rows come in ascending order of their ids.
    """
    if not len(mat):
        return []
    best = np.full(len(mat), np.inf)
    for center in centers:
        best = np.minimum(best, _sq_dist(mat, center))
    picks: list[int] = []
    while len(centers) + len(picks) < k:
        nxt = int(np.argmax(best))
        if not best[nxt] > 0:
            break
        picks.append(nxt)
        best = np.minimum(best, _sq_dist(mat, mat[nxt]))
    return picks


def _groups(group) -> list:
    if group is None:
        return []
    return [group] if isinstance(group, str) else list(group)


def _split(pdf: pd.DataFrame, groups: list) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The rows of each group, by id."""
    pdf = pdf.sort_values("id", kind="stable")
    if groups:
        yield from pdf.groupby(groups, sort=False)
    elif len(pdf):
        yield (), pdf


def _pick_in_first_part(
    pts: DataFrame, k, groups: list, coords: Sequence[str], vector: str | None, part_points: int
) -> DataFrame:
    """The traversal picks of each group's first part, in pick order, with the group's number of parts. The
    lowest id of a group is in its first part."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")
        limit = int(pdf[k].iloc[0]) if isinstance(k, str) else k
        picks = pdf.iloc[traverse(_matrix(pdf, coords, vector), limit)]
        return picks.assign(rank=np.arange(len(picks), dtype=np.int32))

    parts = pts.groupBy(*groups).agg(
        F.ceil(F.count(F.lit(1)) / part_points).alias("parts"), F.min("id").alias("lowest")
    )
    dealt = pts.join(F.broadcast(parts), groups) if groups else pts.crossJoin(F.broadcast(parts))
    first = dealt.where((F.pmod(F.xxhash64("id"), F.col("parts")) == 0) | (F.col("id") == F.col("lowest")))
    schema = T.StructType([*first.schema, T.StructField("rank", T.IntegerType())])
    if not groups:
        return first.groupBy("parts").applyInPandas(run, schema)
    return first.groupBy(*groups).applyInPandas(run, schema)


def _farther_than_guessed(
    mat: np.ndarray, centers: np.ndarray, sure: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For numbers of centers from ``sure`` on, the farthest row and its squared distance, if it is as far as
    the next guessed pick. ``least`` holds that pick's squared distance after each center."""
    steps, tops, distances = [], [], []
    rows, best = np.arange(len(mat)), np.full(len(mat), np.inf)
    for step, center in enumerate(centers[: len(least)], 1):
        np.minimum(best, _sq_dist(mat, center), out=best)
        if step >= sure:
            top = best.argmax()
            if best[top] >= least[step - 1]:
                steps.append(step)
                tops.append(rows[top])
                distances.append(best[top])
        if step % PASS_CENTERS == 0 or step == sure:
            use = best >= least[-1]
            if not use.any():
                break
            if 2 * np.count_nonzero(use) < len(use):
                mat, rows, best = np.asfortranarray(mat[use]), rows[use], best[use]
    return np.array(steps, np.int32), np.array(tops, np.int64), np.array(distances, np.float64)


def _find_farthest(guesses: dict, groups: list, coords: Sequence[str], vector: str | None, keep: list):
    """The farthest points after each guessed pick: ``groups, step, place, d2, keep...``."""

    def farthest(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for key, part in _split(pdf, groups):
            if key in guesses:
                steps, rows, d2 = _farther_than_guessed(_matrix(part, coords, vector), *guesses[key])
                yield part.iloc[rows].assign(step=steps, d2=d2)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, waiting = None, []
        for pdf in chain(batches, [None]):
            if pdf is not None:
                waiting.append(pdf)
            if waiting and (pdf is None or sum(map(len, waiting)) >= PASS_POINTS):
                tops = [*farthest(pd.concat(waiting)), *([] if found is None else [found])]
                waiting = []
                if any(map(len, tops)):
                    tops = pd.concat(tops).sort_values(["d2", "id"], ascending=[False, True])
                    place = tops.groupby([*groups, "step"], sort=False).cumcount()
                    found = tops.assign(place=place)[place < FARTHEST]
        if found is not None:
            yield found[[*groups, "step", "place", "d2", *keep]]

    return run


class _Traversal:
    """One group's sure picks, and the pool of points from which the next ones are guessed."""

    def __init__(self, limit: int, pool: pd.DataFrame):
        self.limit, self.pool = limit, pool
        whole = pool["parts"].iloc[0] == 1
        self.picks = list(pool.sort_values("rank")["id"]) if whole else [pool["id"].min()]
        self.done = whole or limit == 1

    def guess(self, coords: Sequence[str], vector: str | None) -> tuple[np.ndarray, int, np.ndarray]:
        """The sure picks and the guessed ones after them, the number of sure ones, and how far from the
        centers before it each pick is at least, from the second one on."""
        self.pool = self.pool.drop_duplicates("id").sort_values("id")
        mat, ids = _matrix(self.pool, coords, vector), self.pool["id"].to_numpy()
        sure = np.searchsorted(ids, self.picks)
        rows = [*sure, *traverse(mat, self.limit, mat[sure])]
        self.guessed = ids[rows]
        best, least = np.full(len(rows), np.inf), []
        for place in range(1, len(rows)):
            np.minimum(best, _sq_dist(mat[rows], mat[rows[place - 1]]), out=best)
            least.append(best[place])
        if len(rows) < self.limit:  # the pool has no more, but any other point would do
            least.append(np.nextafter(0.0, 1.0))
        return mat[rows], len(sure), np.array(least)

    def accept(self, farthest: pd.DataFrame) -> None:
        """Take the farthest points as picks as long as the guess before them was right."""
        self.pool = pd.concat([self.pool, farthest])
        top = farthest.sort_values(["step", "d2", "id"], ascending=[True, False, True]).drop_duplicates("step")
        for step, d2, pick in zip(top["step"], top["d2"], top["id"], strict=True):
            if step == self.limit or not d2 > 0:
                break
            self.picks.append(pick)
            if list(self.guessed[step : step + 1]) != [pick]:
                return
        self.done = True

    def picked(self) -> pd.DataFrame:
        rows = self.pool.drop_duplicates("id").set_index("id", drop=False).loc[self.picks]
        return rows.assign(rank=np.arange(1, len(rows) + 1, dtype=np.int32))


def _farthest_in_block(block: pa.RecordBatch, corners: np.ndarray, centers: np.ndarray) -> tuple[float, int]:
    """The largest squared distance of a point of the block to its nearest center, and the point's row."""
    (x0, x1, y0, y1), (cx, cy) = corners, centers.T
    gap_x, gap_y = np.maximum(x0 - cx, cx - x1), np.maximum(y0 - cy, cy - y1)
    near = np.square(np.maximum(gap_x, 0)) + np.square(np.maximum(gap_y, 0))
    far = np.square(np.maximum(x1 - cx, cx - x0)) + np.square(np.maximum(y1 - cy, cy - y0))
    mat = np.stack([block.column(c).to_numpy() for c in ("x", "y")], 1)
    best = np.full(len(mat), np.inf)
    for center in centers[near <= far.min()]:  # no other center is the nearest of any point here
        np.minimum(best, _sq_dist(mat, center), out=best)
    rows = np.flatnonzero(best == best.max())
    return best[rows[0]], rows[block.column("id").to_numpy()[rows].argmin()]


def traverse_blocks(blocks: pd.DataFrame, k: int, read: Callable[[int], pa.RecordBatch]) -> list[tuple]:
    """The picks ``id, x, y`` of a point set, in pick order. ``blocks`` holds each block's corners and lowest id."""
    corners = blocks[["x0", "x1", "y0", "y1"]].to_numpy(np.float64)
    x0, x1, y0, y1 = corners.T
    lowest = blocks["lowest"].to_numpy()
    start = int(lowest.argmin())
    block = read(start)
    row = block.column("id").to_numpy().argmin()
    bound, picks = np.full(len(blocks), np.inf), []
    while True:
        picks.append(tuple(block.column(c)[int(row)].as_py() for c in ("id", "x", "y")))
        if len(picks) == k:
            return picks
        x, y = picks[-1][1:]
        far = np.square(np.maximum(x1 - x, x - x0)) + np.square(np.maximum(y1 - y, y - y0))
        np.minimum(bound, far, out=bound)
        centers = np.array([pick[1:] for pick in picks])
        # The lowest id that a block's farthest point may have, and the rows of those that are known.
        first, known = lowest.copy(), {}
        while True:
            tops = np.flatnonzero(bound == bound.max())
            top = int(tops[first[tops].argmin()])
            if top in known or not bound[top] > 0:
                break
            block = read(top)
            bound[top], known[top] = _farthest_in_block(block, corners[top], centers)
            first[top] = block.column("id")[int(known[top])].as_py()
        if not bound[top] > 0:
            return picks
        block, row = read(top), known[top]


def _farthest_first_in_plane(pts: DataFrame, k, groups: list, extra: list, size: int) -> DataFrame:
    """``groups, rank, id, x, y``; ``pts`` holds ``groups, extra, id, x, y``."""
    spark = pts.sparkSession
    spread = [F.percentile_approx(c, [0.01, 0.99], 1000).alias(c) for c in ("x", "y")]
    ranges = [ends for ends in pts.agg(*spread).first() if ends]
    side = max((high - low for low, high in ranges), default=0.0)
    kinds = {f.name: f.dataType.simpleString() for f in pts.schema}
    keys = [*groups, *extra]

    def describe(rows: pa.RecordBatch) -> pd.DataFrame:
        frame = rows.to_pandas().assign(_all=0, _row=range(len(rows)))
        found = frame.groupby(groups or "_all", sort=False, as_index=False).agg(
            **{c: (c, "first") for c in extra},
            start=("_row", "min"), size=("_row", "size"), lowest=("id", "min"),
            x0=("x", "min"), x1=("x", "max"), y0=("y", "min"), y1=("y", "max"),
        )
        return found

    told = [f"{c} {kinds[c]}" for c in keys]
    told += ["start long", "size long", f"lowest {kinds['id']}", *(f"{c} double" for c in ("x0", "x1", "y0", "y1"))]
    folder = fresh_folder(spark, "points")
    placed = in_z_order(pts, side if 0 < side < np.inf else 1.0, groups)
    blocks = write_blocks(placed, folder, size, describe, ", ".join(told))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        places = list(part[["name", "place", "start", "size"]].itertuples(index=False, name=None))

        @lru_cache(KEPT_BLOCKS)
        def read(number: int) -> pa.RecordBatch:
            name, place, start, length = places[number]
            return read_block(folder, name, place).slice(start, length)

        limit = int(part[k].iloc[0]) if isinstance(k, str) else k
        picks = pd.DataFrame(traverse_blocks(part, limit, read), columns=["id", "x", "y"])
        head = {c: part[c].iloc[0] for c in groups}
        return picks.assign(rank=np.arange(1, len(picks) + 1, dtype=np.int32), **head)[schema.names]

    rank = T.StructField("rank", T.IntegerType(), False)
    schema = T.StructType([*(pts.schema[g] for g in groups), rank, *(pts.schema[c] for c in ("id", "x", "y"))])
    if groups:  # the blocks' corners are small but a group is much work, so groups are dealt out by number
        blocks = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *groups)
    return checkpoint(blocks.groupBy(*groups).applyInPandas(run, schema))


def farthest_first(
    points: DataFrame,
    k,
    group=None,
    coords: Sequence[str] = ("x", "y"),
    vector: str | None = None,
    part_points: int = PART_POINTS,
) -> DataFrame:
    """Traversal picks, per ``group`` when given: ``[group...,] rank, id, coords...``.

    Points need a unique ``id`` within a group. With ``vector`` the coordinates are one array
    column instead of ``coords``. ``k`` is a number, or the name of a column that is constant
    within each group. ``group`` is a column name or a list of them, without nulls. With ``vector``
    the picks pass through the driver, and so does the pool of a group that one task cannot hold.
    """
    if not isinstance(k, str):
        k = check_k(k)
    groups = _groups(group)
    keep = ["id", vector] if vector is not None else ["id", *coords]
    extra = [k] if isinstance(k, str) and k not in groups else []
    pts = points.select(*groups, *extra, *keep)
    spark = pts.sparkSession
    if vector is None and len(coords) == 2:
        x, y = coords
        plane = pts.withColumnsRenamed({x: "x", y: "y"})
        picks = _farthest_first_in_plane(plane, k, groups, extra, min(BLOCK_POINTS, part_points))
        return picks.withColumnsRenamed({"x": x, "y": y})
    pool = checkpoint(_pick_in_first_part(pts, k, groups, coords, vector, part_points))
    found = {
        key: _Traversal(int(part[k].iloc[0]) if isinstance(k, str) else k, part)
        for key, part in _split(pool.toArrow().to_pandas(), groups)
    }
    if not all(state.done for state in found.values()):
        if groups:  # so that a task meets few groups, each in one piece
            tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            pts = pts.repartitionByRange(tasks, *groups, "id").sortWithinPartitions(*groups)
        pts = checkpoint(pts)

    steps = [pts.schema[g] for g in groups]
    steps += [T.StructField(c, T.IntegerType()) for c in ("step", "place")]
    steps += [T.StructField("d2", T.DoubleType())]
    steps = T.StructType([*steps, *(pts.schema[c] for c in keep)])
    while guesses := {key: state.guess(coords, vector) for key, state in found.items() if not state.done}:
        farthest = pts.mapInPandas(_find_farthest(guesses, groups, coords, vector, keep), steps)
        top = F.max(F.struct("d2", (-F.col("id")).alias("negative_id"), *keep)).alias("top")
        tops = farthest.groupBy(*groups, "step", "place").agg(top)
        tops = tops.select(*groups, "step", "top.d2", *(f"top.{c}" for c in keep))
        tops = tops.toArrow().to_pandas()
        parts = dict(_split(tops, groups))
        for key in guesses:
            found[key].accept(parts.get(key, tops[:0]))

    rank = T.StructField("rank", T.IntegerType(), False)
    schema = T.StructType([*(pts.schema[g] for g in groups), rank, *(pts.schema[c] for c in keep)])
    picks = [state.picked().assign(**dict(zip(groups, key, strict=True))) for key, state in found.items()]
    rows = pd.concat(picks)[schema.names].itertuples(index=False, name=None) if picks else []
    return spark.createDataFrame([tuple(map(_plain, row)) for row in rows], schema)


def _plain(value):
    """NumPy's scalars and arrays as Python's own."""
    return value.tolist() if isinstance(value, np.generic | np.ndarray) else value


def kcenter_coreset(
    points: DataFrame,
    k: int,
    l: int,
    coords: Sequence[str] = ("x", "y"),
    vector: str | None = None,
) -> DataFrame:
    """Round one: traversal picks in each non-empty ``id mod L`` bucket."""
    return farthest_first(buckets(points, l), k, group="bucket", coords=coords, vector=vector)


def kcenter_centers(
    points: DataFrame,
    k: int,
    l: int,
    coords: Sequence[str] = ("x", "y"),
    vector: str | None = None,
) -> DataFrame:
    """Round two: traversal of the union of round-one picks: ``rank, id, coords...``."""
    core = kcenter_coreset(points, k, l, coords, vector).drop("bucket", "rank")
    return farthest_first(core, k, coords=coords, vector=vector)


def multi_request_centers(points: DataFrame, key: str, k: str) -> DataFrame:
    """Two-round centers of many point sets at once: ``key, rank, id, x, y``.

    ``points`` has ``key``, ``bucket``, ``id``, ``x``, ``y`` and a column ``k`` that is
    constant per ``key``.
    """
    core = farthest_first(points, k, group=[key, "bucket"])
    limits = points.select(key, k).distinct()
    core = core.drop("bucket", "rank").join(limits, key)
    return farthest_first(core, k, group=key)


def _assign_kernel(centers: np.ndarray, ranks: np.ndarray, coords: Sequence[str], vector: str | None):
    def run(batches):
        for pdf in batches:
            mat = _matrix(pdf, coords, vector)
            best = np.full(len(pdf), np.inf)
            who = np.zeros(len(pdf), dtype=np.int32)
            for c, rk in zip(centers, ranks):
                d = _sq_dist(mat, c) if len(pdf) else best
                closer = d < best
                best = np.where(closer, d, best)
                who = np.where(closer, rk, who)
            yield pd.DataFrame(
                {"id": pdf["id"].to_numpy(), "center_rank": who, "distance": np.sqrt(best)}
            )

    return run


def assign_centers(
    points: DataFrame,
    centers: DataFrame,
    coords: Sequence[str] = ("x", "y"),
    vector: str | None = None,
) -> DataFrame:
    """Nearest center of every point: ``id, center_rank, distance`` (lower rank on ties).

    ``centers`` is the output of a traversal, at most K rows, so it is collected once and shipped
    with the task code; points stream through Arrow batches.
    """
    rows = centers.orderBy("rank").collect()
    if vector is not None:
        cmat = np.array([list(r[vector]) for r in rows], dtype=np.float64)
    else:
        cmat = np.array([[r[c] for c in coords] for r in rows], dtype=np.float64)
    ranks = np.array([r["rank"] for r in rows], dtype=np.int32)
    schema = "id long, center_rank int, distance double"
    if len(rows) == 0:
        return points.select(
            "id", F.lit(None).cast("int").alias("center_rank"),
            F.lit(None).cast("double").alias("distance"),
        ).where(F.lit(False))
    cols = ["id", vector] if vector is not None else ["id", *coords]
    return points.select(*cols).mapInPandas(_assign_kernel(cmat, ranks, coords, vector), schema)


def radius(assigned: DataFrame) -> DataFrame:
    """One row ``radius``: the largest nearest-center distance, null without points."""
    return assigned.agg(F.max("distance").alias("radius"))


def _assign_by_kernel(table: dict, key: str, coords: Sequence[str]):
    def run(batches):
        for pdf in batches:
            out = []
            for value, part in pdf.groupby(key, sort=False):
                cmat, ranks = table[value]
                mat = part[list(coords)].to_numpy(dtype=np.float64)
                best = np.full(len(part), np.inf)
                who = np.zeros(len(part), dtype=np.int32)
                for c, rk in zip(cmat, ranks):
                    d = _sq_dist(mat, c)
                    closer = d < best
                    best = np.where(closer, d, best)
                    who = np.where(closer, rk, who)
                out.append(
                    pd.DataFrame(
                        {key: part[key].to_numpy(), "id": part["id"].to_numpy(),
                         "center_rank": who, "distance": np.sqrt(best)}
                    )
                )
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def assign_centers_by(
    points: DataFrame, centers: DataFrame, key: str, coords: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Nearest center of each point of many point sets: ``key, id, center_rank, distance``.

    The centers of all sets together are bounded by the sum of their K values; they are
    collected once and shipped with the task code.
    """
    table: dict = {}
    for r in centers.orderBy(key, "rank").collect():
        table.setdefault(r[key], []).append((r["rank"], [r[c] for c in coords]))
    packed = {
        v: (
            np.array([c for _, c in rows], dtype=np.float64),
            np.array([rk for rk, _ in rows], dtype=np.int32),
        )
        for v, rows in table.items()
    }
    schema = T.StructType(
        [
            points.schema[key],
            T.StructField("id", T.LongType()),
            T.StructField("center_rank", T.IntegerType()),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    pts = points.select(key, "id", *coords).where(F.col(key).isin(list(packed)))
    return pts.mapInPandas(_assign_by_kernel(packed, key, coords), schema)
