"""Repeated passages: remove every byte covered by a long string that also starts somewhere else.

A string of ``SPAN`` bytes counts as repeated if another copy starts anywhere in the collection, in
the same text too. Listing every string of every text would take one row per byte. Instead:

1. Within each span, the ``GRAM``-byte substring with the smallest hash is the span's anchor (the last
   one, if several are equal). Equal spans have equal anchors wherever they stand, and neighbouring
   spans mostly share theirs, so a text becomes a list of runs of spans with one anchor: about one row
   per 80 bytes.
2. Runs whose anchor occurs once hold no repeated span. Of the others, runs with equal content are
   repeated as a whole.
3. What is left are runs that share an anchor but differ in content, as at the edges of a copied
   passage. The text of one run of each content is cut out. Its spans are grouped by their distance to
   the anchor, ``GROUP`` at a time. Spans can only repeat if the bytes common to their group do. Groups
   equal in all their bytes repeat as a whole; those equal in the common bytes only are opened and
   compared span by span.

Hashes of whole runs and spans have 64 bits and are only compared under the same anchor.

Nulls and odd rows: a null text is empty; texts shorter than a span keep all their bytes, and matches
never cross texts; a repeated row is a copy like any other; null ids are allowed; columns beside
``doc_id`` and ``text`` are ignored; an empty table gives an empty result. Long texts are read in
pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.llm.storage import id_text, remove_own, stored
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder

SPAN = 200
GRAM = 40
GROUP = 16
PIECE = 1 << 18  # spans hashed together
PLACES = np.uint64((1 << 20) - 1)  # enough for the places in a piece

# The last span and the anchor's place are counted from the run's first span; small numbers pack well.
RUNS = "doc long, anchor long, content long, first int, more int, ahead int"
CUTTINGS = "anchor long, doc long, first int, last int, place int, alone boolean, bytes binary"
CORES = "anchor long, core long, content long, doc long, first int, part int, begin int, end int"
SPANS = "anchor long, span long, doc long, start int"


class RollingHash:
    """64-bit hashes of substrings: sums of random byte codes times powers of an odd base."""

    def __init__(self, length: int):
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = self._powers(base, length)
        self.inverses = self._powers(inverse, length)

    @staticmethod
    def _powers(base: np.uint64, length: int) -> np.ndarray:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the substrings from ``first`` to before ``end``."""
        mixed = (sums[end] - sums[first]) * self.inverses[first]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(data: np.ndarray, rolling: RollingHash) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor, content, first, last, place`` of the runs of span starts that share an anchor."""
    for at in range(0, len(data) - SPAN + 1, PIECE):
        piece = data[at : at + PIECE + SPAN - 1]
        sums = rolling.sums(piece)
        last_gram = len(piece) - GRAM + 1
        grams = rolling.of(sums, slice(0, last_gram), slice(GRAM, None))
        # The low bits hold the place counted from the end, so the last of equal grams wins.
        place = PLACES - np.arange(last_gram, dtype=np.uint64)
        anchors = sliding_minimum((grams & ~PLACES) | place, SPAN - GRAM + 1)
        first = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
        last = np.concatenate((first[1:] - 1, [len(anchors) - 1]))
        content = rolling.of(sums, first, last + SPAN)
        place = (PLACES - (anchors[first] & PLACES)).astype(np.int64)
        yield grams[place].view(np.int64), content.view(np.int64), first + at, last + at, place + at


def _as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    if not rows:
        return pd.DataFrame(columns=names)
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows)), strict=True)))


def _list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rolling = RollingHash(PIECE + SPAN)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            for anchor, content, first, last, place in anchor_runs(_as_bytes(text), rolling):
                same = np.full(len(anchor), doc)
                rows.append((same, anchor, content, first, last - first, place - first))
        yield _frame(rows, RUNS)


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of every listed run, from its first span's start to its last span's end."""
    names = [c.split()[0] for c in CUTTINGS.split(", ")]
    for batch in batches:
        rows = []
        for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"], strict=True):
            data = _as_bytes(text)
            for run in runs:
                anchor, first, last, place, alone = (run[k] for k in names if k in run)
                own = data[first : last + SPAN].tobytes()
                rows.append((anchor, doc, first, last, place, alone, own))
        yield pd.DataFrame(rows, columns=names)


def _list_cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every group of a run, hashes of the bytes that all its spans share and of all its bytes, and
    its first and last span."""
    rolling = RollingHash(2 * SPAN)
    for batch in batches:
        rows = []
        for anchor, doc, first, last, place, _, own in batch.itertuples(index=False):
            parts = np.arange((first - place) // GROUP, (last - place) // GROUP + 1)
            begin = place - first + parts * GROUP + GROUP - 1
            sums = rolling.sums(np.frombuffer(own, np.uint8))
            cores = rolling.of(sums, begin, begin + SPAN - GROUP + 1).view(np.int64) + parts
            start = np.maximum(place + parts * GROUP, first)
            end = np.minimum(place + parts * GROUP + GROUP - 1, last)
            content = rolling.of(sums, start - first, end - first + SPAN).view(np.int64)
            anchors, docs, firsts = (np.full(len(parts), x) for x in (anchor, doc, first))
            rows.append((anchors, cores, content, docs, firsts, parts, start, end))
        yield _frame(rows, CORES)


def _open_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The single spans of the listed groups; ``doc`` is 0 where the run is known to repeat."""
    rolling = RollingHash(2 * SPAN)
    for batch in batches:
        rows = []
        for anchor, doc, first, last, place, alone, own, parts in batch.itertuples(index=False):
            starts = np.arange(first, last + 1)
            starts = starts[np.isin((starts - place) // GROUP, parts)]
            begin = starts - first
            spans = rolling.of(rolling.sums(np.frombuffer(own, np.uint8)), begin, begin + SPAN)
            owner = np.full(len(starts), doc if alone else 0)
            rows.append((np.full(len(starts), anchor), spans.view(np.int64), owner, starts))
        yield _frame(rows, SPANS)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.pop("text"), batch.pop("runs"), strict=True):
            data = _as_bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            for run in () if runs is None else runs:
                edges[run["first"]] += 1
                edges[run["last"] + SPAN] -= 1
            removed = np.cumsum(edges) > 0
            spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            kept = data[~removed[:-1]].tobytes()
            rows.append((len(data), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``."""
    folder = fresh_folder(docs.sparkSession, "repeated-spans")

    # Rows with equal id and text share a key; they are copies of each other all the same.
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    long_texts = texts.where(F.octet_length("text") >= SPAN)
    runs = stored(long_texts.select("doc", "text").mapInPandas(_list_runs, RUNS), f"{folder}/runs")

    seen = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
    shared = runs.join(seen.select("anchor"), "anchor").select(
        "doc",
        "anchor",
        "content",
        "first",
        (F.col("first") + F.col("more")).alias("last"),
        (F.col("first") + F.col("ahead")).alias("place"),
    )
    runs = stored(shared, f"{folder}/shared")
    remove_own(docs.sparkSession, folder, "runs")  # the largest table; nothing reads it any more
    contents = runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "last", "place")).alias("one")
    )
    contents = stored(contents, f"{folder}/contents")
    whole = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])

    differing = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    opened = (
        contents.join(differing.select("anchor"), "anchor")
        .select(
            "one.doc",
            F.struct("anchor", "one.first", "one.last", "one.place", (F.col("n") == 1).alias("alone")).alias("run"),
        )
        .groupBy("doc")
        .agg(F.collect_list("run").alias("runs"))
    )
    readable = long_texts.join(opened, "doc").select("doc", "text", "runs")
    cuttings = stored(readable.mapInPandas(_cut_out, CUTTINGS), f"{folder}/cuttings")
    cores = stored(cuttings.mapInPandas(_list_cores, CORES), f"{folder}/cores")
    kinds = cores.groupBy("anchor", "core", "content").agg(F.count(F.lit(1)).alias("n"))
    kinds = stored(kinds, f"{folder}/kinds")
    equal = cores.join(kinds.where("n > 1").drop("n"), ["anchor", "core", "content"])
    mixed = kinds.groupBy("anchor", "core").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    parts = (
        cores.join(mixed.select("anchor", "core"), ["anchor", "core"])
        .groupBy("doc", "first")
        .agg(F.collect_list("part").alias("parts"))
    )
    names = [c.split()[0] for c in CUTTINGS.split(", ")]
    groups = cuttings.join(parts, ["doc", "first"]).select(*names, "parts")
    spans = stored(groups.mapInPandas(_open_groups, SPANS), f"{folder}/spans")
    twice = spans.groupBy("anchor", "span").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
    single = spans.where("doc != 0").join(twice.select("anchor", "span"), ["anchor", "span"])

    repeats = (
        whole.select("doc", "first", "last")
        .unionByName(equal.select("doc", F.col("begin").alias("first"), F.col("end").alias("last")))
        .unionByName(single.select("doc", F.col("start").alias("first"), F.col("start").alias("last")))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(repeats, "doc", "left")
        .select(id_text(), "text", "runs")
        .mapInPandas(
            _cut,
            "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every document of the table."""
    return cut_repeats(load(spark, tables_dir, "documents")).drop("kept")
