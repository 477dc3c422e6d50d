"""Frequent-item reports over the whole item feed, and value bands of the event table.

The feed is reduced to valid occurrences first: one row per feed position, with the item parsed
as a 64-bit integer. Thresholds are double products, as in ``freq >= phi * N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.functions.geometry import finite
from rarepoint.operators import frequent
from rarepoint.operators.frequent import FrequencyParams
from rarepoint.operators.ordering import first_n
from rarepoint.plans.tables import load
from rarepoint.sources import items
from rarepoint.workdir import checkpoint

PARAMS = FrequencyParams(phi=0.07, epsilon=0.06, delta=0.1, seed=42)


def feed_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.occurrences(load(spark, tables_dir, "item_stream"))


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_rejects(load(spark, tables_dir, "item_stream"))


def feed_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_spellings(load(spark, tables_dir, "item_stream"))


def feed_prefix(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    return first_n(feed_occurrences(spark, tables_dir), "seq", n)


def feed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent.item_histogram(feed_occurrences(spark, tables_dir))


def feed_frequent_items(spark: SparkSession, tables_dir: str, phi: float = PARAMS.phi) -> DataFrame:
    return frequent.frequent_items(feed_occurrences(spark, tables_dir), phi)


def feed_reservoir(spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS) -> DataFrame:
    return frequent.reservoir_sample(feed_occurrences(spark, tables_dir), params.m, params.seed)


def feed_reservoir_items(
    spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS
) -> DataFrame:
    return frequent.reservoir_frequent_items(feed_reservoir(spark, tables_dir, params))


def feed_sticky_counts(
    spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS
) -> DataFrame:
    return frequent.sticky_counts(feed_occurrences(spark, tables_dir), params.r, params.seed)


def _sticky_items(occ: DataFrame, params: FrequencyParams):
    total = frequent.occurrence_count(occ)
    est = frequent.sticky_counts(occ, params.r, params.seed, total=total)
    return est, frequent.sticky_frequent_items(est, params.phi, params.epsilon, total)


def feed_sticky_items(
    spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS
) -> DataFrame:
    return _sticky_items(feed_occurrences(spark, tables_dir), params)[1]


def summaries(occ: DataFrame, params: FrequencyParams):
    """All three summaries of one occurrence table, which is read once."""
    occ = checkpoint(occ.select("seq", "item"))
    total = frequent.occurrence_count(occ)
    hist = frequent.item_histogram(occ)
    exact = frequent.frequent_items(occ, params.phi, total=total)
    sample_items = frequent.reservoir_frequent_items(
        frequent.reservoir_sample(occ, params.m, params.seed)
    )
    est = frequent.sticky_counts(occ, params.r, params.seed, total=total)
    sticky_items = frequent.sticky_frequent_items(est, params.phi, params.epsilon, total)
    return hist, exact, sample_items, est, sticky_items


def feed_flags(spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS) -> DataFrame:
    _, exact, sample_items, _, sticky_items = summaries(feed_occurrences(spark, tables_dir), params)
    return frequent.flag_estimates(exact, sample_items, sticky_items)


def feed_summary_sizes(
    spark: SparkSession, tables_dir: str, params: FrequencyParams = PARAMS
) -> DataFrame:
    hist, exact, sample_items, est, sticky_items = summaries(
        feed_occurrences(spark, tables_dir), params
    )
    return frequent.summary_sizes(hist, exact, params.m, sample_items, est, sticky_items)


def event_value_bands(spark: SparkSession, tables_dir: str, phi: float = 0.07) -> DataFrame:
    """Bands ``floor(value / 10)`` holding at least a fraction phi of the events."""
    ev = load(spark, tables_dir, "events")
    occ = ev.where(finite("value")).select(
        F.floor(F.col("value") / F.lit(10.0)).cast("long").alias("item")
    )
    return frequent.frequent_items(occ, phi)


_OCC = (
    "o AS (SELECT seq, TRY_CAST(t AS BIGINT) AS item FROM ("
    "SELECT DISTINCT seq, trim(item, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream) "
    "WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)"
)
_R = "(ln(1 / (0.1::DOUBLE * 0.07::DOUBLE)) / 0.06::DOUBLE)"


def _draw(method: str) -> str:
    return f"(('0x' || substr(md5('42:{method}:' || seq), 1, 13))::BIGINT::DOUBLE / 4503599627370496::DOUBLE)"


_STICKY = (
    f"s AS (SELECT o.item, count(*)::BIGINT AS est_freq FROM o JOIN ("
    f"SELECT item, min(seq) AS first_seq FROM o WHERE {_draw('sticky')} < "
    f"least(1.0, {_R} / (SELECT count(*) FROM o)) GROUP BY item) a "
    "ON o.item = a.item AND o.seq >= a.first_seq GROUP BY o.item)"
)
_EXACT = (
    "e AS (SELECT item, count(*)::BIGINT AS freq FROM o GROUP BY item "
    "HAVING count(*) >= 0.07::DOUBLE * (SELECT count(*) FROM o))"
)
_RES = f"rs AS (SELECT seq, item FROM o ORDER BY {_draw('reservoir')}, seq LIMIT 15)"

ITEM_HISTOGRAM_SQL = f"WITH {_OCC} SELECT item, count(*)::BIGINT AS freq FROM o GROUP BY item"

FREQUENT_ITEMS_SQL = f"WITH {_OCC}, {_EXACT} SELECT item, freq FROM e"

FIRST_N_ITEMS_SQL = f"WITH {_OCC} SELECT seq, item FROM o ORDER BY seq LIMIT 1000000"

RESERVOIR_SAMPLE_SQL = f"WITH {_OCC}, {_RES} SELECT seq, item FROM rs"

RESERVOIR_FREQUENT_ITEMS_SQL = f"WITH {_OCC}, {_RES} SELECT DISTINCT item FROM rs"

STICKY_COUNTS_SQL = f"WITH {_OCC}, {_STICKY} SELECT item, est_freq FROM s"

STICKY_FREQUENT_ITEMS_SQL = (
    f"WITH {_OCC}, {_STICKY} SELECT item, est_freq FROM s "
    "WHERE est_freq >= (0.07::DOUBLE - 0.06::DOUBLE) * (SELECT count(*) FROM o)"
)

FREQUENT_ITEMS_FLAGS_SQL = f"""
WITH {_OCC}, {_EXACT}, {_RES}, {_STICKY},
est AS (SELECT DISTINCT 'reservoir' AS method, item FROM rs
        UNION ALL
        SELECT 'sticky', item FROM s
        WHERE est_freq >= (0.07::DOUBLE - 0.06::DOUBLE) * (SELECT count(*) FROM o))
SELECT method, est.item, CASE WHEN e.item IS NULL THEN '-' ELSE '+' END AS flag
FROM est LEFT JOIN e ON est.item = e.item
"""

FREQUENT_ITEMS_SIZES_SQL = f"""
WITH {_OCC}, {_EXACT}, {_RES}, {_STICKY}
SELECT 'exact' AS method, (SELECT count(DISTINCT item) FROM o)::BIGINT AS structure_size,
       (SELECT count(*) FROM e)::BIGINT AS n_reported
UNION ALL
SELECT 'reservoir', 15::BIGINT, (SELECT count(DISTINCT item) FROM rs)::BIGINT
UNION ALL
SELECT 'sticky', (SELECT count(*) FROM s)::BIGINT,
       (SELECT count(*) FROM s
        WHERE est_freq >= (0.07::DOUBLE - 0.06::DOUBLE) * (SELECT count(*) FROM o))::BIGINT
"""

ITEM_SPELLINGS_SQL = (
    "WITH r AS (SELECT DISTINCT seq, item AS raw, trim(item, ' ' || chr(9) || chr(13) || chr(10)) AS t "
    "FROM item_stream) SELECT TRY_CAST(t AS BIGINT) AS item, raw, count(*)::BIGINT AS n FROM r "
    "WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL GROUP BY 1, 2"
)

ITEM_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT seq, item, arrived_at,
                  trim(item, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream)
SELECT seq, item, arrived_at,
       CASE WHEN item IS NULL THEN 'missing'
            WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'range' ELSE 'format' END AS reason
FROM r
WHERE item IS NULL OR NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL
"""

EVENT_FREQUENT_VALUES_SQL = """
WITH o AS (SELECT floor(value / 10.0)::BIGINT AS item FROM events WHERE isfinite(value))
SELECT item, count(*)::BIGINT AS freq FROM o GROUP BY item
HAVING count(*) >= 0.07::DOUBLE * (SELECT count(*) FROM o)
"""

VALID_OCCURRENCES_SQL = """
WITH r AS (SELECT DISTINCT seq, item, arrived_at,
                  trim(item, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM item_stream)
SELECT seq, TRY_CAST(t AS BIGINT) AS item, arrived_at FROM r
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""
