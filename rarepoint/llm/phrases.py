"""Phrases whose words belong together, mined level by level from sorted occurrence relations.

The relation of level k holds every occurrence of a k-word phrase that may still be frequent, sorted by
piece and position. Joining it with itself at adjacent positions of a piece gives the occurrences of level
k + 1. These are counted by group, and only occurrences of frequent groups take part in the next level.

The relation lies in blocks of whole documents, so the merge join needs no shuffle: an occurrence's neighbour
is the next entry of its block, and one mark stands for any gap. A block numbers its groups itself, shard by
shard. Only its counts per group move through the cluster, to the group's shard, where those of all blocks are
added up; the block gets back an id for each of its groups, or the mark for those that are too rare. So a phrase
that a third of all rows hold is one entry per block, and a group's number never has to travel with it.

Nulls and odd rows: a null text has no words; a null language is ``und``; ids are not used, so repeated rows
count as often as they are stored; a very long text is a block of its own; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.llm.storage import remove_own, stored
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder

MIN_COUNT = 30
MAX_WORDS = 4
PER_LANGUAGE = 2000
SCALE = 2_000_000
KEPT_SHARE = 80  # percent of a phrase's occurrences that make a longer phrase replace it
BLOCK_WORDS = 3 << 19
# Spark reads 4096 rows of a Parquet file at a time, so that rows must be short however many blocks a file has.
ROW_ENTRIES = 1 << 12
SHARDS = 1 << 10  # of the groups of all blocks; a task counts one at a time

GAP = -1
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CLEANED = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")

# A block's rows: parts of its relation, then its groups by shard, each part or shard from number ``start`` on.
# A group of single words has a language and a word, longer ones the ids of the two shorter groups that they
# overlap from.
LISTS = dict.fromkeys(["lang", "word"], pa.string()) | dict.fromkeys(["entries", "first", "second", "n"], pa.int32())
BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "start": pa.int32(), "shard": pa.int32()} | {c: pa.list_(t) for c, t in LISTS.items()}
)
BLOCK = "block long, start int, shard int, lang array<string>, word array<string>, entries array<int>, "
BLOCK += "first array<int>, second array<int>, n array<int>"


def _lists(starts: np.ndarray, values, kind: pa.DataType) -> pa.ListArray:
    """The values cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array([*starts, len(values)], pa.int32()), pa.array(values, kind))


def _flat(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts groups of the same shard together, and each group's number in it."""
    order = np.argsort(shards.astype(np.uint16), kind="stable")
    numbers = np.empty(len(order), np.int32)
    numbers[order] = np.arange(len(order), dtype=np.int32)
    return order, numbers


def _block_rows(block: int, entries: np.ndarray, shards: np.ndarray, **groups) -> pa.Table:
    """The rows of a block whose groups are in the order of their shards."""
    tables = []
    parts = np.arange(0, len(entries), ROW_ENTRIES)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    for begin, columns in ((parts, {"entries": entries}), (starts, groups)):
        found = {"block": np.full(len(begin), block), "start": begin.astype(np.int32)}
        if columns is groups:
            found["shard"] = shards[begin].astype(np.int32)
        found |= {name: _lists(begin, values, LISTS[name]) for name, values in columns.items()}
        arrays = [found.get(f.name, pa.nulls(len(begin), f.type)) for f in BLOCK_SCHEMA]
        tables.append(pa.table(arrays, schema=BLOCK_SCHEMA))
    return pa.concat_tables(tables)


def _close_gaps(entries: np.ndarray) -> np.ndarray:
    gap = entries == GAP
    gap[1:] &= gap[:-1]
    gap[:1] = False
    return entries[~gap]


def _read_words(block_words: int):
    """The relation of single words, in blocks of so many words or one longer text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = count(TaskContext.get().partitionId() << 15)

        def fresh():
            numbers = count()
            return defaultdict(lambda: defaultdict(numbers.__next__)), []

        def finished() -> list[pa.RecordBatch]:
            pairs = [(k, lang, word) for lang, words in groups.items() for word, k in words.items()]
            pairs.sort()
            shards = np.array([crc32(word) % SHARDS for _, _, word in pairs], np.int64)
            order, numbers = _by_shard(shards)
            entries = np.append(numbers, np.int32(GAP))[np.array(found, np.int32)]
            return _block_rows(
                next(blocks),
                entries,
                shards[order],
                lang=[pairs[k][1] for k in order],
                word=[pairs[k][2].decode() for k in order],
                n=np.bincount(entries[entries != GAP], minlength=len(pairs)),
            ).to_batches()

        groups, found = fresh()
        for batch in batches:
            for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True):
                number = groups[lang].__getitem__
                for piece in text.encode().lower().translate(CLEANED).split(b"\n"):
                    if words := piece.split():
                        found.extend(map(number, words))
                        found.append(GAP)
                if len(found) >= block_words:
                    yield from finished()
                    groups, found = fresh()
        if found:
            yield from finished()

    return run


def _extend(last: bool):
    """Join a block's occurrences of frequent groups at adjacent positions. The last level is only counted."""

    def run(key: tuple, relation: pa.Table, frequent: pa.Table) -> pa.Table:
        if not len(relation) or not len(frequent):
            return BLOCK_SCHEMA.empty_table()
        ids = np.append(_flat(frequent.sort_by("start"), "ids").to_numpy(), np.int32(GAP))
        entries = _close_gaps(ids[_flat(relation.sort_by("start"), "entries").to_numpy()])
        first, second = entries[:-1], entries[1:]
        both = (first != GAP) & (second != GAP)
        pairs = (first[both].astype(np.int64) << 32) | second[both]
        groups, found, n = np.unique(pairs, return_inverse=True, return_counts=True)
        mixed = groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        shards = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(SHARDS)).astype(np.int64)
        order, numbers = _by_shard(shards)
        joined = np.full(0 if last else len(first), GAP, np.int32)
        if not last:
            joined[both] = numbers[found]
        groups = groups[order]
        return _block_rows(
            key[0].as_py(), _close_gaps(joined), shards[order],
            first=groups >> 32, second=groups & 0xFFFFFFFF, n=n[order],
        )

    return run


def _count_groups(relation: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """``block, start, ids``: for each block and shard, the ids of its groups, ``GAP`` for rare ones. Rows
    without a block hold the frequent groups themselves: ``ids, keys..., f``."""
    kinds = {"ids": pa.int32()} | {c: LISTS[c] for c in keys} | {"f": pa.int64()}
    schema = pa.schema({"block": pa.int64(), "start": pa.int32()} | {c: pa.list_(t) for c, t in kinds.items()})

    def run(key: tuple, groups: pa.Table) -> pa.Table:
        n = _flat(groups, "n").to_numpy()
        columns = [_flat(groups, c) for c in keys]
        one, two = (c.dictionary_encode().indices.to_numpy().astype(np.int64) for c in columns)
        _, row, number = np.unique(one << 32 | two, return_index=True, return_inverse=True)
        f = np.bincount(number, n).astype(np.int64)  # exact up to 2^53
        frequent = f >= min_count
        ids = np.where(frequent, (np.cumsum(frequent) - 1) * SHARDS + key[0].as_py(), GAP).astype(np.int32)
        sizes = groups["n"].combine_chunks().value_lengths().to_numpy()
        blocks = {"block": groups["block"], "start": groups["start"]}
        blocks["ids"] = _lists(np.cumsum(sizes) - sizes, ids[number], pa.int32())
        found = {"ids": ids[frequent], "f": f[frequent]}
        found |= {c: values.take(pa.array(row[frequent])) for c, values in zip(keys, columns, strict=True)}
        found = {c: _lists([0], values, kinds[c]) for c, values in found.items()}
        return pa.concat_tables(
            pa.table([part.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)
            for part, size in ((blocks, len(groups)), (found, 1))
        )

    types = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long"}
    out = "block long, start int, " + ", ".join(f"{c} array<{types[t]}>" for c, t in kinds.items())
    groups = relation.where("n is not null").select("shard", "block", "start", *keys, "n")
    return groups.groupBy("shard").applyInArrow(run, out)


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, f`` of all phrases found ``min_count`` times, and ``lang, n`` of all words."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrases")
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    relation = stored(texts.mapInArrow(_read_words(block_words), BLOCK), f"{folder}/relation-1")
    words_of = relation.where("n is not null").select(F.inline(F.arrays_zip("lang", "n")))
    n_words = stored(words_of.groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/n")
    keys, phrases = ["lang", "word"], []
    for words in range(1, max_words + 1):
        counted = stored(_count_groups(relation, keys, min_count), f"{folder}/groups-{words}")
        frequent = counted.where("block is not null").select("block", "start", "ids")
        found = counted.where("block is null").select(F.inline(F.arrays_zip("ids", *keys, "f")))
        found = found.withColumnRenamed("ids", "id")
        if words == 1:
            named = found.select("id", "lang", F.col("word").alias("phrase"), "f")
        else:
            first = phrases[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"))
            last = F.substring_index("phrase", " ", -1).alias("tail")
            second = phrases[-1].select(F.col("id").alias("second"), last)
            phrase = F.concat_ws(" ", "head", "tail").alias("phrase")
            named = found.join(first, "first").join(second, "second").select("id", "lang", phrase, "f")
            named = stored(named, f"{folder}/phrases-{words}")
        phrases.append(named)
        if words < max_words:
            entries = spark.read.parquet(f"{folder}/relation-{words}").where("entries is not null")
            both = entries.select("block", "start", "entries").groupBy("block").cogroup(frequent.groupBy("block"))
            extended = both.applyInArrow(_extend(words + 1 == max_words), BLOCK)
            relation = stored(extended, f"{folder}/relation-{words + 1}")
            remove_own(spark, folder, f"relation-{words}")
            keys = ["first", "second"]
    found = phrases[0].withColumn("words", F.lit(1))
    for words, level in enumerate(phrases[1:], 2):
        found = found.unionByName(level.withColumn("words", F.lit(words)))
    return found.drop("id"), n_words


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = PER_LANGUAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases that hold together best.

    ``a`` counts the phrase; ``l`` and ``r`` count the two parts at its weakest cut, whose score
    ``2000000 * a / (l + r)``, rounded down, is that of the phrase. Phrases that mostly occur inside one
    longer phrase are left out.
    """
    found, n_words = frequent_phrases(docs, min_count, max_words, block_words)
    counts = found.select("lang", "phrase", "f")
    long = found.where("words > 1").withColumnRenamed("f", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE}BD div (cast(l as decimal(20, 0)) + r)")
    scored = (
        long.select("*", cut)
        .withColumn("head", _part(F.lit(1), F.col("cut")))
        .withColumn("tail", _part(F.col("cut") + 1, F.col("words") - F.col("cut")))
        .join(counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "words", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    # Every shorter phrase inside a phrase, with the count of the most common phrase around it.
    start = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start")
    around = (
        long.where("words > 2")
        .select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
        .select("*", start)
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    share = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * KEPT_SHARE
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(share, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    # The best of every part of a language, then the best of these.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    place = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    best = parted.withColumn("place", place).where(F.col("place") <= per_language)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        best.withColumn("rank", rank.cast("long"))
        .where(F.col("rank") <= per_language)
        .join(n_words, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language in the documents."""
    return collocations(load(spark, tables_dir, "documents"))
