"""Token counts per document from flat token files.

A token file is a plain row of little-endian integers: the ids of one document after another, each
document closed by an end-of-document id. There is no index. The files are cut into blocks of fixed
size; each task searches its blocks for separators with one vectorised comparison. A document that
spans several blocks is stitched by a prefix scan over the block table, which hands every block the
place of the last separator before it and the number of documents that ended before it.

Ids after the last separator of a file form one more document. Empty files have no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.llm.storage import file_store, stored

BLOCK_TOKENS = 1 << 22


def _search(separator: int, dtype: str):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first, n in zip(batch["file"], batch["first"], batch["n"], strict=True):
                store, inner = file_store(path)
                with store.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(int(n) * width, int(first) * width), dtype)
                ends = np.flatnonzero(ids == separator) + first
                yield pd.DataFrame({"file": [path], "first": [first], "n": [n], "ends": [ends]})

    return run


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    work_folder: str,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``file, place, n_tokens``: the length of every document, numbered from 0 within its file.

    ``folder`` holds the token files (``*.bin``); the separators found go to ``work_folder``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.bin")
        .load(folder)
        .select("path", F.floor(F.col("length") / np.dtype(dtype).itemsize).alias("size"))
        .where("size > 0")
    )
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long")))
    blocks = (
        files.select(F.col("path").alias("file"), "size", first.alias("first"))
        .select("file", "first", F.least(F.lit(block_tokens), F.col("size") - F.col("first")).alias("n"))
        .repartition("file", "first")
    )
    found = stored(
        blocks.mapInPandas(_search(separator, dtype), "file string, first long, n long, ends array<long>"),
        f"{work_folder}/separators",
    )
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = Window.partitionBy("file").orderBy(F.desc("first"))
    state = found.select(
        "file",
        "first",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("place"),
        (F.row_number().over(last) == 1).alias("is_last"),
    )
    # Each document runs from the separator before it to its own; the last block also closes what is
    # left at the end of the file.
    file_end = F.col("first") + F.col("n")
    is_open = F.col("is_last") & (F.coalesce(F.array_max("ends"), F.col("last_end")) < file_end - 1)
    ends = F.when(is_open, F.array_append("ends", file_end)).otherwise(F.col("ends"))
    return (
        found.join(state, ["file", "first"])
        .select("file", "place", "last_end", ends.alias("ends"))
        .select(
            "file",
            "place",
            F.posexplode(
                F.zip_with(
                    "ends",
                    F.slice(F.concat(F.array("last_end"), "ends"), F.lit(1), F.size("ends")),
                    lambda end, start: end - start - 1,
                )
            ).alias("k", "n_tokens"),
        )
        .select("file", (F.col("place") + F.col("k")).alias("place"), "n_tokens")
    )
