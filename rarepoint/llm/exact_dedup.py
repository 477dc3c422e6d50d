"""Exact duplicates: of documents whose texts are equal up to white space, one stays.

Every text is reduced to the SHA-256 of its normalised form in one pass. Rows are dealt into
runs; a run keeps, per digest, the smallest id and the number of rows. Runs then merge in rounds,
``fan_in`` neighbours at a time, until one run is left, so a text that a third of all rows share
shrinks to a few entries per run before its entries ever meet. Every merge groups by the digest
and by a second, independent hash of the text, so an id is only kept for texts that agree in both.

Nulls and odd rows: a null text counts as empty; a null id is never the smallest unless all ids of
the group are null; rows that repeat an id share its fate; columns beside ``doc_id`` and ``text``
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.plans.tables import load
from rarepoint.workdir import checkpoint

RUNS = 16
FAN_IN = 4


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null gives ''."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, mark`` per row: SHA-256 and a second hash of the normalised text."""
    text = docs.select("doc_id", one_spaced(F.col("text")).alias("text"))
    return text.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("mark")
    )


def merge_runs(rows: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: ``digest, mark, keep_id, group_size``."""
    level = (
        rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
        .groupBy("run", "digest", "mark")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest", "mark")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return level.drop("run")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = checkpoint(digests(docs))
    # The join key is the digest in hexadecimal, so both sides are dealt out for the join itself
    # and adaptive execution can split the rows of a very common text.
    key = F.lower(F.hex("digest"))
    groups = merge_runs(rows).select(
        key.alias("text_sha256"), F.col("mark").alias("group_mark"), "keep_id", "group_size"
    )
    return (
        rows.select("doc_id", key.alias("text_sha256"), "mark")
        .join(groups, "text_sha256")
        .where(F.col("mark") == F.col("group_mark"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without the copies, all columns as they are; rows without an id stay."""
    copies = mark_copies(docs).where(~F.col("kept") & F.col("doc_id").isNotNull())
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, over the whole table."""
    return mark_copies(load(spark, tables_dir, "documents"))


# Per document, the id that stays of its group of equal texts.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents),
g AS (
  SELECT text_sha256, min(doc_id) AS keep_id, count(*)::BIGINT AS group_size FROM t GROUP BY 1)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM t JOIN g USING (text_sha256)
"""
