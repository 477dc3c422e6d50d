"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to weight the documents that meet the
targets, entropy balancing takes the one closest to equal weights: a document of source s is taken
exp(lambda_s) times per word. The dual problem is convex and Newton's method solves it. Documents
of one source share their tilt, so the sum over documents in its gradient is the source's word
count times exp(lambda_s); that sum is one distributed aggregate and the iterations run on it, one
source per row.

Rates become whole copies: every document is taken floor(rate) times, and some get one more copy to
spend the source's remaining words. How many of each size do is settled from the longest documents to
the shortest: all lengths get the same share, and what a long document takes too much or too little is
made up by shorter ones. So the words miss the target by no more than half a document that all shorter
ones together cannot outweigh. Among documents of one size a fixed random order decides.

Nulls and odd rows: a null text has no words; the null source is a source of its own, ordered last;
rows that repeat an id count as documents of their own; a table without words gives targets of
zero; columns beside ``doc_id``, ``text`` and ``source`` are ignored by ``mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.plans.tables import load
from rarepoint.workdir import checkpoint

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 60
ORDER_BUCKETS = 4096
SIZE_BLOCK = 256


def word_sizes(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source_key, size`` per document; the key sorts as the source, null last."""
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.when(F.col("source").isNull(), F.lit("1"))
        .otherwise(F.concat(F.lit("0"), F.col("source")))
        .alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long")
        .alias("size"),
    )


def word_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source_key, source_size, target``: words shared out by weight, capped per source.

    Sources in key order take the weights in turn. A target stops at ``max_copies`` times the
    source's size and the excess is shared out again. The final share per unit of weight is the
    largest of those found when sources are capped in order of size per weight. This table has one
    row per source.
    """
    every = Window.partitionBy()
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    weighted = totals.withColumn("weight", weight).withColumn(
        "cap", F.col("source_size") * float(max_copies)
    )
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    share = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        weighted.withColumn("share", share)
        .withColumn("share", F.max("share").over(every))
        .select(
            "source_key",
            "source_size",
            F.least("cap", F.col("share") * F.col("weight")).alias("target"),
        )
    )


def newton_rate(source_size: Column, target: Column, steps: int = NEWTON_STEPS) -> Column:
    """exp(lambda) where lambda minimises source_size * exp(lambda) - target * lambda."""
    tilt = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.lit(0.0),
        lambda x, _: x - 1 + target / (source_size * F.exp(x)),
    )
    return F.when((source_size > 0) & (target > 0), F.exp(tilt)).otherwise(F.lit(0.0))


def _deal_size(state: Column, group: Column) -> Column:
    """Settle how many documents of one size get one more copy, and carry on what is left."""
    size, documents = group["size"], group["documents"]
    due = state["due"] + documents * state["aim"] / state["words"]
    wanted = F.floor(due + 0.5)
    words = state["words"] - documents * size
    # Between these numbers the shorter documents can still spend what is left.
    least = F.ceil((state["aim"] - words) / size - 1e-9)
    most = F.floor(state["aim"] / size + 1e-9)
    nearer = F.when(state["aim"] - most * size - words <= least * size - state["aim"], most).otherwise(least)
    extra = F.when(least > most, nearer).otherwise(F.least(F.greatest(wanted, least), most))
    extra = F.least(F.greatest(extra, F.lit(0)), documents)
    return F.struct(
        (state["aim"] - extra * size).alias("aim"),
        words.alias("words"),
        (due - wanted).alias("due"),
        state["blocks"].alias("blocks"),
        F.concat(state["block"], F.array(extra)).alias("block"),
    )


def _deal_extra(groups: DataFrame) -> DataFrame:
    """``source_key, size, dealt``: how many documents of each size get one more copy.

    ``groups`` has ``source_key, extra_aim, size, documents``, one row per source and size. Results are
    gathered in blocks, as appending to one long array copies it every time.
    """
    none = F.array().cast("array<bigint>")
    start = F.struct(
        F.col("extra_aim").alias("aim"),
        F.col("words"),
        F.lit(0.0).alias("due"),
        F.array().cast("array<array<bigint>>").alias("blocks"),
        none.alias("block"),
    )

    def close_block(state: Column) -> Column:
        blocks = F.concat(state["blocks"], F.array(state["block"])).alias("blocks")
        return F.struct(*[state[c].alias(c) for c in ("aim", "words", "due")], blocks, none.alias("block"))

    blocks = F.transform(
        F.sequence(F.lit(1), F.size("sizes"), F.lit(SIZE_BLOCK)),
        lambda first: F.slice("sizes", first, SIZE_BLOCK),
    )
    dealt = F.aggregate(
        blocks,
        start,
        lambda state, block: F.aggregate(block, state, _deal_size, close_block),
        lambda state: F.flatten(state["blocks"]),
    )
    return (
        groups.groupBy("source_key")
        .agg(
            F.first("extra_aim").alias("extra_aim"),
            F.sum(F.col("size") * F.col("documents")).alias("words"),
            F.sort_array(F.collect_list(F.struct("size", "documents")), asc=False).alias("sizes"),
        )
        .select("source_key", F.explode(F.arrays_zip("sizes", dealt.alias("dealt"))).alias("one"))
        .select("source_key", "one.sizes.size", "one.dealt")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    buckets: int = ORDER_BUCKETS,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``."""
    sizes = checkpoint(word_sizes(docs))
    plan = (
        word_targets(sizes, weights, max_copies)
        .withColumn("rate", newton_rate(F.col("source_size"), F.col("target")))
        # A rate a rounding error below a whole number is that number.
        .withColumn("base", F.floor(F.col("rate") + 1e-9))
        .withColumn(
            "extra_aim", F.greatest(F.lit(0.0), F.col("target") - F.col("base") * F.col("source_size"))
        )
        .drop("rate")
    )
    dealt = _deal_extra(
        sizes.where("size > 0")
        .groupBy("source_key", "size")
        .agg(F.count(F.lit(1)).alias("documents"))
        .join(plan.select("source_key", "extra_aim"), "source_key")
    )
    # A document's place among those of its size: its place in a bucket after all earlier buckets.
    order = F.xxhash64("doc_id", F.lit("mix"))
    group = ["source_key", "size", "bucket"]
    placed = sizes.withColumn("bucket", F.pmod(order, F.lit(buckets))).withColumn(
        "place", F.row_number().over(Window.partitionBy(*group).orderBy(order, "doc_id", "row"))
    )
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_places = (
        placed.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("start", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
        .join(dealt, ["source_key", "size"])
        .select(*group, (F.col("dealt") - F.col("start")).alias("open"))
    )
    state = (
        placed.join(open_places, group, "left")
        .join(plan, "source_key")
        .withColumn("extra", F.col("place") <= F.coalesce("open", F.lit(0)))
    )
    copies = F.col("base") + F.col("extra").cast("long")
    return state.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
    )


def take_copies(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it, all columns kept.

    Rows without an id, and documents without words, are taken once.
    """
    counts = (
        mix(docs, max_copies=max_copies)
        .where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy(F.col("doc_id").alias("mixed_id"))
        .agg(F.max("copies").cast("int").alias("mixed_copies"))
    )
    times = F.array_repeat(F.lit(0), F.coalesce(counts["mixed_copies"], F.lit(1)))
    joined = docs.join(counts, docs["doc_id"] == counts["mixed_id"], "left")
    # Longer than every column of the documents, so it is none of them.
    copy = "mixed_copy".ljust(1 + max(map(len, docs.columns)), "_")
    return joined.select(*[docs[c] for c in docs.columns], F.explode(times).alias(copy)).drop(copy)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes every document, sources weighing 5, 2, 1 in turn."""
    return mix(load(spark, tables_dir, "documents")).drop("copies")
