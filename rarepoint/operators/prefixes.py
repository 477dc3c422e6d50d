"""Frequent items of many prefixes of one feed, without copying the feed per prefix.

The requested prefixes cut the feed into bands: band 0 ends where the shortest prefix ends, band 1
where the next one does, and so on. Every occurrence lies in one band, and a prefix is a run of bands
from 0. Occurrences are therefore counted, sampled and admitted once per band, and only those small
results are added up per request. There are few bands, and one item may fill much of the feed, so the feed is
never shuffled by band or by item: the small tables of bands and of admitted items go to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarepoint.functions.draws import uniform_draw
from rarepoint.operators.frequent import RESERVOIR, STICKY
from rarepoint.operators.joins import broadcast_if_small
from rarepoint.operators.ordering import prefix_ends
from rarepoint.workdir import checkpoint

# Parts in which a band is sampled before its parts are compared.
SAMPLE_PARTS = 256


class PrefixSummaries:
    """Summaries of the first ``n`` occurrences for every request.

    ``occ`` holds ``seq, item`` with unique ``seq``; ``requests`` holds ``request_id, n, m, r`` with the
    reservoir size ``m`` and the sticky sampling budget ``r``.
    """

    def __init__(self, occ: DataFrame, requests: DataFrame, seed: int = 42):
        self.seed = seed
        occ = occ.select("seq", "item")
        ends = checkpoint(prefix_ends(occ, "seq", requests.select("n").distinct()))
        # One row: where the prefixes end. Prefixes longer than the feed have no end.
        cuts = ends.agg(F.sort_array(F.collect_set("last")).alias("cuts"))
        self.requests = (
            requests.join(ends, "n", "left")
            .crossJoin(F.broadcast(cuts))
            .withColumn(
                "last_band",
                F.coalesce(F.array_position("cuts", F.col("last")) - 1, F.size("cuts")).cast("int"),
            )
            .drop("cuts", "last")
        )
        longest = self.requests.agg(F.max("last_band").alias("longest"))
        band = F.size(F.filter("cuts", lambda cut: cut < F.col("seq")))
        self.feed = checkpoint(
            occ.crossJoin(F.broadcast(cuts.crossJoin(longest)))
            .withColumn("band", band)
            .where(F.col("band") <= F.col("longest"))
            .select("seq", "item", "band")
        )
        self.reach = self.requests.select(
            "request_id", "m", "r", F.explode(F.sequence(F.lit(0), "last_band")).alias("band")
        )
        self.reached = broadcast_if_small(self.reach.select("request_id", "band"))
        self.counts = checkpoint(self.feed.groupBy("item", "band").agg(F.count(F.lit(1)).alias("n")))
        band_sizes = self.counts.groupBy("band").agg(F.sum("n").alias("n"))
        self.totals = checkpoint(
            self.reach.join(band_sizes, "band").groupBy("request_id").agg(F.sum("n").alias("n_taken"))
        )

    def histogram(self) -> DataFrame:
        """``request_id, item, freq``."""
        return self.counts.join(self.reached, "band").groupBy("request_id", "item").agg(F.sum("n").alias("freq"))

    def reservoir(self) -> DataFrame:
        """The ``m`` occurrences of each prefix with the smallest draws: ``request_id, seq, item``."""
        drawn = self.feed.withColumn("u", uniform_draw(self.seed, RESERVOIR, F.col("seq")))
        largest = F.broadcast(self.reach.groupBy("band").agg(F.max("m").alias("largest")))
        part = F.pmod(F.xxhash64("seq"), F.lit(SAMPLE_PARTS))
        for keys in (["band", part], ["band"]):
            place = F.row_number().over(Window.partitionBy(*keys).orderBy("u", "seq"))
            drawn = drawn.withColumn("place", place).join(largest, "band")
            drawn = drawn.where("place <= largest").drop("place", "largest")
        place = F.row_number().over(Window.partitionBy("request_id").orderBy("u", "seq"))
        sampled = drawn.join(self.reach, "band").withColumn("place", place)
        return sampled.where("place <= m").select("request_id", "seq", "item")

    def sticky(self) -> DataFrame:
        """Sticky sampling estimates of each prefix: ``request_id, item, est_freq``."""
        rates = self.reach.join(self.totals, "request_id").select(
            "request_id", "band", F.least(F.lit(1.0), F.col("r") / F.col("n_taken")).alias("rate")
        )
        largest = F.broadcast(rates.groupBy("band").agg(F.max("rate").alias("largest")))
        first = checkpoint(
            self.feed.withColumn("u", uniform_draw(self.seed, STICKY, F.col("seq")))
            .join(largest, "band")
            .where("u < largest")
            .join(rates, "band")
            .where("u < rate")
            .groupBy("request_id", "item")
            .agg(F.min("seq").alias("start"))
        )
        # An item has at most one start per request. Its occurrences are counted between starts.
        starts = first.groupBy("item").agg(F.sort_array(F.collect_set("start")).alias("starts"))
        between = (
            self.feed.join(broadcast_if_small(starts), "item")
            .withColumn("passed", F.size(F.filter("starts", lambda s: s <= F.col("seq"))))
            .where("passed > 0")
            .groupBy("item", "band", "passed")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return (
            first.join(starts, "item")
            .select("request_id", "item", F.array_position("starts", F.col("start")).alias("own"))
            .join(between, "item")
            .where("passed >= own")
            .join(self.reach.select("request_id", "band"), ["request_id", "band"])
            .groupBy("request_id", "item")
            .agg(F.sum("n").alias("est_freq"))
        )
