"""The item feed as a stream: ingest, exact counts, reservoir sample, sticky counts.

All jobs share one front end: the raw feed is read as a stream and items are parsed. Jobs that count
drop replayed positions by one bit for each position of the feed, kept in blocks in the stream's state;
jobs that keep a bounded set of positions recognise replays by that set and need no such state.
Each micro-batch then updates small snapshot tables (see ``Snapshots``); a re-run batch rewrites
its own version, so a restart from the checkpoint neither loses nor double counts anything.

* Exact counts are the sum of the counts of all batches. A batch writes its own counts only, so what it
  writes follows its size, not the length of the feed. Counts per minute work alike and give the periods in
  which an item was frequent, however late its rows arrive.
* The reservoir keeps the m occurrences with the smallest seeded draw seen so far. Draws are
  fixed per position, so the result is the same uniform sample as the table form whatever the
  batch sizes, and later batches are not favoured.
* Sticky sampling keeps a row only for admitted items: the first admitted position and the count
  of occurrences met since. The admission rate is ``r / n`` for a declared stream length n.
* The report on the first n occurrences keeps the n smallest positions. A late row that belongs among
  them takes its place and the largest position leaves, so arrival order does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rarepoint.functions.draws import uniform_draw
from rarepoint.functions.parsing import ascii_integer_text, parse_item, strip_feed_spaces
from rarepoint.operators import frequent
from rarepoint.operators.frequent import FrequencyParams
from rarepoint.operators.ordering import first_n
from rarepoint.streaming.source import Snapshots, exists, stream_table


# Positions of the feed whose bits form one value of the stream's state.
BLOCK_POSITIONS = 1 << 16


def _first_deliveries(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A block's rows whose position has not been read before."""
    seen = np.zeros(BLOCK_POSITIONS, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)).astype(bool)
    for part in rows:
        part = part.drop_duplicates("seq")
        at = part["seq"].to_numpy() - key[0] * BLOCK_POSITIONS
        yield part[~seen[at]].drop(columns="block")
        seen[at] = True
    state.update((np.packbits(seen).tobytes(),))


def drop_replays(feed: DataFrame) -> DataFrame:
    """Each position of a streamed feed once, in whatever batch it comes again. ``seq`` is never null."""
    block = F.floor(F.col("seq") / BLOCK_POSITIONS).cast("long")
    return (
        feed.withColumn("block", block)
        .groupBy("block")
        .applyInPandasWithState(
            _first_deliveries, feed.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
        )
    )


def _feed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None, unique: bool = True
) -> DataFrame:
    """The raw feed; with ``unique``, replayed positions are dropped."""
    raw = stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    raw = raw.select("seq", "item", "arrived_at")
    return drop_replays(raw) if unique else raw


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_item_feed(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse the feed into ``work_dir/items`` (seq, item, arrived_at) and quarantine the rest in
    ``work_dir/rejects`` (seq, item, arrived_at, reason). Returns both tables."""
    stream = _feed_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("value", parse_item(F.col("item"))).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        good = parsed.where(F.col("value").isNotNull()).select(
            "seq", F.col("value").alias("item"), "arrived_at"
        )
        t = strip_feed_spaces(F.col("item"))
        reason = (
            F.when(F.col("item").isNull(), F.lit("missing"))
            .when(ascii_integer_text(t), F.lit("range"))
            .otherwise(F.lit("format"))
        )
        bad = parsed.where(F.col("value").isNull()).select(
            "seq", "item", "arrived_at", reason.alias("reason")
        )
        part = f"batch={int(batch_id):012d}"
        good.write.mode("overwrite").parquet(f"{work_dir}/items/{part}")
        bad.write.mode("overwrite").parquet(f"{work_dir}/rejects/{part}")
        parsed.unpersist()

    _run(stream, handle, f"{work_dir}/checkpoint")
    items = spark.read.schema("seq long, item long, arrived_at timestamp_ntz").parquet(
        f"{work_dir}/items"
    ).drop("batch")
    rejects = spark.read.schema(
        "seq long, item string, arrived_at timestamp_ntz, reason string"
    ).parquet(f"{work_dir}/rejects").drop("batch")
    return items.select("seq", "item", "arrived_at"), rejects.select(
        "seq", "item", "arrived_at", "reason"
    )


def _occurrences(batch: DataFrame, *keep: str) -> DataFrame:
    return (
        batch.withColumn("value", parse_item(F.col("item")))
        .where(F.col("value").isNotNull())
        .select("seq", F.col("value").alias("item"), *keep)
    )


def merge_counts(old: DataFrame | None, new: DataFrame, key: list[str], value: str) -> DataFrame:
    """Add ``new`` counts to ``old`` counts per key."""
    if old is None:
        return new
    return old.unionByName(new).groupBy(*key).agg(F.sum(value).cast("long").alias(value))


def merge_sample(old: DataFrame | None, new: DataFrame, m: int) -> DataFrame:
    """The m rows with the smallest ``(u, seq)`` among both samples, each position once."""
    both = new if old is None else old.unionByName(new)
    return both.dropDuplicates(["seq"]).orderBy("u", "seq").limit(int(m))


def merge_sticky(
    old: DataFrame | None, batch_occ: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Update the sticky table ``item, first_seq, est_freq`` with one batch of occurrences."""
    drawn = batch_occ.withColumn("u", uniform_draw(seed, frequent.STICKY, F.col("seq")))
    admitted = (
        drawn.where(F.col("u") < F.lit(min(1.0, float(rate))))
        .groupBy("item")
        .agg(F.min("seq").alias("first_seq"))
    )
    if old is None:
        firsts = admitted
    else:
        firsts = (
            old.select("item", "first_seq")
            .unionByName(admitted)
            .groupBy("item")
            .agg(F.min("first_seq").alias("first_seq"))
        )
    # An item tracked before this batch counts all it meets, late rows too; a new one counts from its
    # admission on. Tracked items number about r in expectation; the table is small by construction.
    known = old.select("item", F.lit(True).alias("known")) if old is not None else None
    tracked = (
        firsts.withColumn("known", F.lit(None).cast("boolean"))
        if known is None
        else firsts.join(known, "item", "left")
    )
    counted = (
        batch_occ.join(F.broadcast(tracked), "item")
        .where(F.col("known").isNotNull() | (F.col("seq") >= F.col("first_seq")))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("est_freq"))
    )
    prior = (
        old.select("item", "est_freq")
        if old is not None
        else batch_occ.sparkSession.createDataFrame([], "item long, est_freq long")
    )
    totals = prior.unionByName(counted).groupBy("item").agg(
        F.sum("est_freq").cast("long").alias("est_freq")
    )
    return firsts.join(totals, "item", "left").select(
        "item", "first_seq", F.coalesce("est_freq", F.lit(0)).cast("long").alias("est_freq")
    )


def _summary_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    update,
    max_files_per_trigger: int | None,
    unique: bool = True,
) -> Snapshots:
    snaps = Snapshots(spark, f"{work_dir}/snapshots")
    stream = _feed_stream(spark, source, max_files_per_trigger, unique)

    def handle(batch: DataFrame, batch_id: int) -> None:
        occ = _occurrences(batch).persist(StorageLevel.MEMORY_AND_DISK)
        # Reading the whole batch once lets the de-duplication state of every partition commit,
        # even when the update itself needs only part of the batch.
        occ.count()
        update(snaps, occ, batch_id, snaps.latest_before(batch_id))
        snaps.commit(batch_id)
        occ.unpersist()

    _run(stream, handle, f"{work_dir}/checkpoint")
    return snaps


def _count_stream(
    spark: SparkSession, source: str, work_dir: str, keys: dict, max_files_per_trigger: int | None
) -> DataFrame:
    """Exact counts ``keys..., freq`` over the whole feed; each batch adds its own to ``work_dir/counts``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = _occurrences(batch, "arrived_at").groupBy(*(c.alias(name) for name, c in keys.items()))
        counts = counts.agg(F.count(F.lit(1)).alias("freq"))
        counts.write.mode("overwrite").parquet(f"{work_dir}/counts/batch={int(batch_id):012d}")

    _run(_feed_stream(spark, source, max_files_per_trigger), handle, f"{work_dir}/checkpoint")
    if not exists(spark, f"{work_dir}/counts"):
        empty = spark.createDataFrame([], "seq long, item long, arrived_at timestamp_ntz")
        return empty.select(*(c.alias(name) for name, c in keys.items()), F.lit(0).cast("long").alias("freq"))
    return spark.read.parquet(f"{work_dir}/counts").groupBy(*keys).agg(F.sum("freq").alias("freq"))


def stream_item_histogram(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact ``item, freq`` over the whole feed read as a stream."""
    return _count_stream(spark, source, work_dir, {"item": F.col("item")}, max_files_per_trigger)


def stream_frequent_periods(
    spark: SparkSession,
    source: str,
    work_dir: str,
    phi: float = 0.07,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``item, first_minute, last_minute, freq``: the unbroken runs of minutes in which an item was frequent.

    An item is frequent in a minute if it makes up at least ``phi`` of the minute's occurrences, by the time
    they were emitted. A minute without occurrences ends a run.
    """
    minute = F.date_trunc("minute", "arrived_at").cast("timestamp_ntz")
    keys = {"minute": minute, "item": F.col("item")}
    counts = _count_stream(spark, source, work_dir, keys, max_files_per_trigger)
    totals = counts.groupBy("minute").agg(F.sum("freq").alias("total"))
    frequent_in = counts.join(totals, "minute").where(F.col("freq") >= F.lit(float(phi)) * F.col("total"))
    # Few items are frequent in any minute. Within a run, minute and place rise together.
    number = F.expr("timestampdiff(MINUTE, timestamp_ntz'1970-01-01', minute)")
    place = F.row_number().over(Window.partitionBy("item").orderBy("minute"))
    return (
        frequent_in.withColumn("run", number - place)
        .groupBy("item", "run")
        .agg(
            F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"), F.sum("freq").alias("freq")
        )
        .drop("run")
    )


def stream_reservoir_sample(
    spark: SparkSession,
    source: str,
    work_dir: str,
    params: FrequencyParams = FrequencyParams(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A uniform sample ``seq, item`` of min(m, N) occurrences of the feed read as a stream."""

    def update(snaps: Snapshots, occ: DataFrame, batch_id: int, prev: int | None) -> None:
        drawn = occ.withColumn("u", uniform_draw(params.seed, frequent.RESERVOIR, F.col("seq")))
        snaps.write("sample", merge_sample(snaps.read("sample", prev), drawn, params.m), batch_id)

    # A replayed position has the draw it had before: it is in the sample already or falls out again.
    snaps = _summary_stream(spark, source, work_dir, update, max_files_per_trigger, unique=False)
    out = snaps.latest("sample")
    if out is None:
        return spark.createDataFrame([], "seq long, item long")
    return out.select("seq", "item")


def stream_sticky_counts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    n: int = 1_000_000,
    params: FrequencyParams = FrequencyParams(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sticky estimates ``item, est_freq`` with admission rate r / n for a declared length n."""
    rate = params.r / float(n)

    def update(snaps: Snapshots, occ: DataFrame, batch_id: int, prev: int | None) -> None:
        snaps.write("sticky", merge_sticky(snaps.read("sticky", prev), occ, rate, params.seed),
                    batch_id)

    snaps = _summary_stream(spark, source, work_dir, update, max_files_per_trigger)
    out = snaps.latest("sticky")
    if out is None:
        return spark.createDataFrame([], "item long, est_freq long")
    return out.select("item", "est_freq")


def stream_frequent_items(
    spark: SparkSession,
    source: str,
    work_dir: str,
    n: int = 1_000_000,
    params: FrequencyParams = FrequencyParams(),
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Exact, reservoir and sticky frequent items of the n valid occurrences with the smallest
    positions, from one pass over the feed.

    The state is those occurrences, at most n rows, committed once per batch; all three summaries are
    taken from it, so they always agree. Positions have gaps and rows arrive late, so only the end of
    the input settles which occurrences belong; the stream is read to its end. Returns the flagged
    report ``method, item, flag`` and the sizes ``method, structure_size, n_reported``.
    """

    def update(snaps: Snapshots, occ: DataFrame, batch_id: int, prev: int | None) -> None:
        old = snaps.read("prefix", prev)
        both = occ if old is None else old.unionByName(occ)
        snaps.write("prefix", first_n(both.dropDuplicates(["seq"]), "seq", n), batch_id)

    snaps = _summary_stream(spark, source, work_dir, update, max_files_per_trigger, unique=False)
    prefix = snaps.latest("prefix")
    if prefix is None:
        prefix = spark.createDataFrame([], "seq long, item long")
    hist = frequent.item_histogram(prefix)
    total = frequent.occurrence_count(prefix)
    exact = frequent.frequent_items(prefix, params.phi, total=total)
    sample_items = frequent.reservoir_frequent_items(
        frequent.reservoir_sample(prefix, params.m, params.seed)
    )
    estimates = frequent.sticky_counts(prefix, params.r, params.seed, n=n)
    sticky_items = frequent.sticky_frequent_items(estimates, params.phi, params.epsilon, total)
    flags = frequent.flag_estimates(exact, sample_items, sticky_items)
    report = exact.select(
        F.lit(frequent.EXACT).alias("method"), "item", F.lit("+").alias("flag")
    ).unionByName(flags.select("method", "item", "flag"))
    return report, frequent.summary_sizes(hist, exact, params.m, sample_items, estimates, sticky_items)
