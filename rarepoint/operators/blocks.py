"""Blocks of points that lie close together, in files that every task can read.

Searches that look at few places of a large table read single blocks instead of shuffling the points to
wherever they are needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarepoint.llm.storage import file_store
from rarepoint.workdir import checkpoint

_TILE_LIMIT = 2**30


def _spread_bits(df: DataFrame, names: list[str]) -> DataFrame:
    """Put a zero before every bit of the named integers, which lie between 0 and 2^31 - 1."""
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ):
        # One step a projection: a single expression would repeat its input 32 times.
        df = df.withColumns(
            {n: F.col(n).bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask)) for n in names}
        )
    return df


def in_z_order(points: DataFrame, d: float, by: Sequence[str] = ()) -> DataFrame:
    """The rows of each group in Z-order of ``x, y``, first of tiles of side D, then inside the tile."""

    def tile(c: str) -> Column:
        near = F.greatest(F.lit(-_TILE_LIMIT), F.least(F.lit(_TILE_LIMIT - 1), F.floor(F.col(c) / d)))
        return (near + _TILE_LIMIT).cast("long")

    def inner(c: str) -> Column:
        share = F.col(c) / d - F.floor(F.col(c) / d)
        return F.least(F.lit(2**31 - 1), F.floor(share * 2**31)).cast("long")

    keyed = points.withColumns(
        {"_tx": tile("x"), "_ty": tile("y"), "_ix": inner("x"), "_iy": inner("y")}
    )
    keyed = _spread_bits(keyed, ["_tx", "_ty", "_ix", "_iy"]).select(
        *points.columns,
        F.shiftleft("_tx", 1).bitwiseOR(F.col("_ty")).alias("_tile"),
        F.shiftleft("_ix", 1).bitwiseOR(F.col("_iy")).alias("_inner"),
    )
    order = [*by, "_tile", "_inner", "x", "y"]
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With the other columns, the rows at one crowded coordinate can go to several partitions.
    others = [c for c in points.columns if c not in order]
    placed = keyed.repartitionByRange(parts, *order, *others).sortWithinPartitions(*order, *others)
    return placed.select(*points.columns)


def write_blocks(
    placed: DataFrame, folder: str, size: int, describe: Callable[[pa.RecordBatch], pd.DataFrame], schema: str
) -> DataFrame:
    """Write each partition's rows in order to an Arrow file of its own, a record batch per ``size`` rows. Returns
    what ``describe`` tells of each block, with ``part, place, name``: its partition, place and file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)
        first = next(batches, None)
        if first is None:
            return
        name, found, rest = uuid.uuid4().hex, [], []  # a repeated task writes another file
        packed = pa.ipc.IpcWriteOptions(compression="zstd")
        with (
            store.open_output_stream(f"{path}/{name}") as out,
            pa.ipc.new_file(out, first.schema, options=packed) as file,
        ):
            for batch in chain([first], batches, [None]):
                rest += [] if batch is None else [batch]
                if sum(map(len, rest)) < size and batch is not None:
                    continue
                rows = pa.Table.from_batches(rest, first.schema).combine_chunks()
                whole = len(rows) if batch is None else len(rows) // size * size
                for start in range(0, whole, size):
                    block = rows.slice(start, min(size, whole - start)).to_batches()[0]
                    file.write_batch(block)
                    found.append(describe(block).assign(place=len(found)))
                rest = rows.slice(whole).to_batches()
        if found:
            told = pd.concat(found).assign(part=TaskContext.get().partitionId(), name=name)
            yield pa.RecordBatch.from_pandas(told[names], preserve_index=False)

    schema = f"{schema}, part long, place long, name string"
    names = [column.split()[0] for column in schema.split(", ")]
    return checkpoint(placed.mapInArrow(write, schema))


def read_block(folder: str, name: str, place: int) -> pa.RecordBatch:
    store, path = file_store(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        return pa.ipc.open_file(file).get_batch(place)
