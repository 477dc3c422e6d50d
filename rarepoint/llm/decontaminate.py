"""Benchmark decontamination: find documents that contain passages of benchmark items.

Every item is cut into windows of ten consecutive words (a shorter item is one window). A document
contains a window only if it contains all shingles of the window, so one necessary shingle, the
window's rarest in the documents, is enough to find every candidate:

1. One pass over the documents keeps the positions of shingles that some window holds. A filter built
   from the windows' shingle hashes, with 16 bits or more for each up to a million of them, does this
   inside the scan; it may let others through, which later steps remove, but never loses one.
2. The kept positions give each shingle's frequency. Each window's shingles are ordered by it and
   the rarest one is joined with the documents' positions.
3. The shingle's place in the window fixes where the window must begin. Candidates that would begin
   before the document or end after it go; the rest are compared word by word.

Nulls and odd rows: a null text has no words; items without words match nothing; a null item id
counts as an item but is left out of the list of ids; rows that repeat an id are judged one by one;
columns beside ``doc_id`` or ``item_id`` and ``text`` are ignored; empty tables give clean documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.plans.tables import load
from rarepoint.workdir import checkpoint

WINDOW = 10
SHINGLE = 5
FILTER_WORDS = 1 << 14, 1 << 18  # longs of the smallest and largest shingle filter: 128 KiB and 2 MiB
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Letters and digits in runs, A-Z lower-cased; everything beyond ASCII counts as a letter."""
    parts = F.split(
        F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()),
        r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    )
    return F.array_remove(parts, "")


def shingle_hash(tokens: Column, at: Column, length: int) -> Column:
    """Hash of ``length`` words from the 0-based place ``at`` on."""
    return F.xxhash64(F.lit(length), *[F.get(tokens, at + i) for i in range(length)])


def places(tokens: Column, length: int) -> Column:
    """The 0-based places where ``length`` words begin."""
    last = F.size(tokens) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window``: the distinct word windows of every item."""
    tokens = benchmark.select("item_id", words(F.col("text")).alias("tokens"))
    length = F.least(F.size("tokens"), F.lit(window))
    return (
        tokens.where(F.size("tokens") > 0)
        .select(
            "item_id",
            "tokens",
            length.alias("length"),
            F.explode(F.sequence(F.lit(1), F.size("tokens") - length + 1)).alias("start"),
        )
        .select("item_id", F.slice("tokens", F.col("start"), F.col("length")).alias("window"))
        .distinct()
    )


def window_shingles(windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``window, shingle_length, offset, shingle`` of every distinct window."""
    parts = None
    for length in range(1, shingle + 1):
        size = F.size("window")
        own = windows.where(size == length if length < shingle else size >= length)
        own = own.select(
            "window",
            F.lit(length).alias("shingle_length"),
            F.explode(places(F.col("window"), length)).alias("offset"),
        ).withColumn("shingle", shingle_hash(F.col("window"), F.col("offset"), length))
        parts = own if parts is None else parts.unionByName(own)
    return parts


def filter_size(shingles: int) -> int:
    """Longs of the filter: a power of two that gives every shingle 16 bits, within bounds."""
    least, most = FILTER_WORDS
    return min(most, max(least, 1 << (shingles // 4).bit_length()))


def _filter_bits(shingles: DataFrame, size: int) -> Column:
    """A constant array of ``size`` longs with two bits set per shingle hash."""
    bit = F.explode(F.array(*[_bit(F.col("shingle"), i, size) for i in range(2)]))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
    set_bits = (
        shingles.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.bit_or(one).alias("bits"))
    )
    found = dict(set_bits.collect())
    text = ",".join(str(found.get(i, 0)) for i in range(size))
    return F.split(F.lit(text), ",").cast("array<bigint>")


def _bit(shingle: Column, which: int, size: int) -> Column:
    return F.shiftright(shingle, 32 * which).bitwiseAND(size * 64 - 1)


def _may_hold(bits: Column, shingle: Column, size: int) -> Column:
    """True if both bits of the hash are set."""

    def is_set(bit: Column) -> Column:
        word = F.get(bits, F.shiftright(bit, 6).cast("int"))
        return F.getbit(word, bit.bitwiseAND(63).cast("int")) == 1

    return is_set(_bit(shingle, 0, size)) & is_set(_bit(shingle, 1, size))


def _candidates(docs: DataFrame, bits: Column, size: int, lengths: list[int], window: int) -> DataFrame:
    """``row, doc_id, n_words, found``: places of shingles that pass the filter, with the words
    around them."""
    tokens = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("tokens")
    )

    def of_length(length: int) -> Column:
        def passes(at: Column) -> Column:
            return _may_hold(bits, shingle_hash(F.col("tokens"), at, length), size)

        def described(at: Column) -> Column:
            first = F.greatest(at - (window - length), F.lit(0))
            return F.struct(
                shingle_hash(F.col("tokens"), at, length).alias("shingle"),
                at.alias("place"),
                first.alias("from"),
                F.slice(F.col("tokens"), first + 1, F.lit(2 * window - length)).alias("around"),
            )

        return F.transform(F.filter(places(F.col("tokens"), length), passes), described)

    found = F.concat(*map(of_length, lengths))
    n_words = F.size("tokens").cast("long").alias("n_words")
    return tokens.select("row", "doc_id", n_words, found.alias("found"))


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit if it lies inside an occurrence of a window; an item counts if one of its windows
    occurs.
    """
    item_of = checkpoint(item_windows(benchmark, window))
    windows = item_of.select("window").distinct()
    shingles = checkpoint(window_shingles(windows, shingle))
    lengths = sorted(r[0] for r in shingles.select("shingle_length").distinct().collect())
    size = filter_size(shingles.select("shingle").distinct().count())
    bits = _filter_bits(shingles, size)
    scanned = checkpoint(_candidates(docs, bits, size, lengths or [shingle], window))
    found = scanned.select("row", "n_words", F.inline("found"))

    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen"))
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(
            F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "offset")).alias("rare")
        )
        .where(F.col("rare.seen") > 0)
        .select("window", "rare.shingle", "rare.offset", F.size("window").alias("length"))
    )
    start = F.col("place") - F.col("offset")
    hits = checkpoint(
        found.join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .where(F.slice("around", start - F.col("from") + 1, F.col("length")) == F.col("window"))
        .select("row", start.alias("start"), (start + F.col("length")).alias("end"), "window")
    )

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (
        hits.select("row", "start", "end")
        .distinct()
        .select("row", F.greatest(F.col("end") - reached, F.lit(0)).alias("new"))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = (
        hits.select("row", "window")
        .distinct()
        .join(item_of, "window")
        .select("row", "item_id")
        .distinct()
        .groupBy("row")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("ids"),
        )
    )
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(covered, "row", "left")
        .join(items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, all columns as they are; rows without an id stay."""
    hit = mark_contaminated(docs, benchmark).where("contaminated and doc_id is not null")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document of the table."""
    return mark_contaminated(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
