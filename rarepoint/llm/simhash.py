"""Near duplicates by SimHash, found by covering the fingerprint space with anchor points.

A text's fingerprint has 64 bits; each is the majority over the hashes of its word shingles. Texts
whose fingerprints differ in few bits are linked, and linked texts form groups.

To find all pairs within ``max_distance`` bits without comparing everything, the 64 bits are cut
into three blocks. Of two linked fingerprints, at least one block differs in at most a third of the
allowed bits. In that block, anchors are the points whose first 15 bits are a codeword of the
perfect Hamming code: every value lies within one bit of exactly one anchor. A fingerprint is
replicated to every anchor within the covering radius plus the block's threshold, and compared there
with those whose nearest anchor it is.

Only distinct fingerprints are compared, so exact copies cost nothing. Groups come from merging
links by repeated spreading of the smallest label; each step is a grouped aggregate. All joins are merge
joins, so neither links nor fingerprints reach the driver, not even to be broadcast.

Nulls and odd rows: a null or empty text has the fingerprint zero, linked like any other; a null id is
never a group's smallest unless all are null; rows that repeat an id are rows of their own; columns
beside ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.llm.storage import id_text
from rarepoint.plans.tables import load
from rarepoint.workdir import checkpoint

SHINGLE = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and width of each block
CODE_BITS = 15
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PIECE = 1 << 16  # shingles hashed at a time, so a very long text needs little memory


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles; 0 without words.

    Words are runs without ASCII white space; A-Z count as lower case. A bit is set if it is set in
    over half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, PIECE):
        hashes = np.fromiter(
            (digest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in range(at, min(n, at + PIECE))),
            np.uint64,
        )
        # Bits are counted by byte value: eight small histograms instead of 64 sums.
        for k, column in enumerate(hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
            ones[8 * k : 8 * k + 8] += np.bincount(column, minlength=256) @ BYTE_BITS
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print`` per row; the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select(id_text(), "text").mapInPandas(run, "doc_id string, print long")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _near_codewords(radius: int) -> list[list[int]]:
    """Per syndrome of the 15-bit Hamming code, the bit flips of up to ``radius`` bits that lead to
    a codeword. A value's syndrome is the XOR of the 1-based places of its set bits."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for mask in range(1 << CODE_BITS):
        if mask.bit_count() <= radius:
            flips[_syndrome(mask)].append(mask)
    return flips


def _syndrome(value: int) -> int:
    found = 0
    for bit in range(CODE_BITS):
        if value >> bit & 1:
            found ^= bit + 1
    return found


def anchor_table(radius: int, width: int) -> list[list[int]]:
    """Per syndrome, the flips within ``width`` bits that lead to an anchor within ``radius``."""
    raw = [m << CODE_BITS for m in range(1 << (width - CODE_BITS)) if m.bit_count() <= radius]
    code = _near_codewords(radius)
    return [
        [a | b for a in code[s] for b in raw if (a | b).bit_count() <= radius]
        for s in range(CODE_BITS + 1)
    ]


def _syndrome_column(value: Column) -> Column:
    found = F.lit(0)
    for k in range(4):
        # Bit k of the syndrome is the parity of the places whose number has bit k set.
        places = sum(1 << i for i in range(CODE_BITS) if (i + 1) >> k & 1)
        parity = F.bit_count(value.bitwiseAND(places)).bitwiseAND(1)
        found = found + parity * (1 << k)
    return found


def anchors(prints: DataFrame, threshold: int, nearest: bool) -> DataFrame:
    """``block, anchor, print``: one row per block for the nearest anchor, or one for every anchor
    within the covering radius, 1, plus the threshold."""
    radius = 1 if nearest else 1 + threshold

    def of_block(k: int, first: int, width: int) -> Column:
        value = F.shiftrightunsigned("print", first).bitwiseAND((1 << width) - 1)
        flips = F.array(*[F.array(*map(F.lit, f)) for f in _flips(radius, width, nearest)])

        def place(flip: Column) -> Column:
            anchor = value.bitwiseXOR(flip.cast("long"))
            return F.struct(F.lit(k).alias("block"), anchor.alias("anchor"))

        return F.transform(F.get(flips, _syndrome_column(value)), place)

    rows = [of_block(k, first, width) for k, (first, width) in enumerate(BLOCKS)]
    return prints.select("print", F.inline(F.concat(*rows))).select("block", "anchor", "print")


def _flips(radius: int, width: int, nearest: bool) -> list[list[int]]:
    if nearest:  # the one codeword within a bit, other bits as they are
        return _near_codewords(1)
    return anchor_table(radius, width)


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: pairs of distinct fingerprints, a < b, that differ in at most ``max_distance`` bits."""
    threshold = max_distance // len(BLOCKS)
    home = anchors(prints, threshold, nearest=True).withColumnRenamed("print", "a")
    copies = anchors(prints, threshold, nearest=False).withColumnRenamed("print", "b")
    return (
        home.join(copies.hint("merge"), ["block", "anchor"])
        .where(
            (F.col("a") != F.col("b"))
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        )
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def components(pairs: DataFrame) -> DataFrame:
    """``print, root``: for every linked fingerprint, the smallest one reachable over links.

    Every round, each node hands the smallest neighbour it knows to all its larger neighbours, then
    to itself and all smaller ones. This halves distances until every group is a star.
    """
    edges, before = checkpoint(pairs.select("a", "b")), None
    while (now := _content(edges)) != before:
        before = now
        edges = checkpoint(_stars(_stars(edges, larger=True), larger=False))
    return edges.select(F.col("b").alias("print"), F.col("a").alias("root"))


def _content(edges: DataFrame) -> tuple:
    """Row count and sum of row hashes, to see whether a round changed anything."""
    row = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(row)).first())


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One half-round. ``edges`` holds each link once, a < b."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.where(F.col("b") > F.col("a")).join(near.hint("merge"), "a").select("root", "b")
    else:
        near = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        moved = (
            edges.join(near.hint("merge"), edges["b"] == near["node"]).select("root", F.col("a").alias("b"))
        ).unionByName(near.select("root", F.col("node").alias("b")))
    return (
        moved.where(F.col("root") != F.col("b"))
        .select(F.least("root", "b").alias("a"), F.greatest("root", "b").alias("b"))
        .distinct()
    )


def group_near_copies(
    docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``."""
    rows = checkpoint(fingerprints(docs, shingle))
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("print"), max_distance))
    labelled = distinct.join(roots.hint("merge"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = labelled.select("print", "root").join(smallest.hint("merge"), "root")
    groups = groups.select(_hex_digits("print"), "component_id")
    return (
        rows.select("doc_id", _hex_digits("print"))
        .join(groups.hint("merge"), "fingerprint")
        .select("doc_id", "fingerprint", "component_id")
    )


def _hex_digits(value: str) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0")).alias("fingerprint")


def keep_one_per_group(
    docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents with one of each group of near copies, all columns as they are; the one with
    the smallest id stays, and so do rows without an id."""
    groups = group_near_copies(docs, shingle, max_distance)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(extra.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies over the whole table."""
    return group_near_copies(load(spark, tables_dir, "documents"))
