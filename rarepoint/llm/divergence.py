"""How the sources of a language differ in their words.

One pass over the documents builds an index in memory: for every term the sources that use it, with counts,
and the number of documents. When a block is full, it leaves as a run sorted by term. The runs are dealt to
shards by term, merged there in term order, and every term's counts are added up. Only terms that enough
documents of the language hold stay. So a term that all rows hold is one entry per block and language.

Two sources are compared over all terms, though most terms are missing in one of them or both. A pair's sum
therefore starts from the value that two missing terms give, times the number of terms; streaming over the
merged counts then corrects it for the terms that one side holds (by how often it holds them, not one by one)
and for those that both hold.

Shares and values are whole numbers: a share is ``1 + 1e9 * (count + 1) / (total + terms)`` and a value
``(p - q)^2 / q``, both rounded down.

Nulls and odd rows: a null text, language or source counts as ''; ids are not used, so repeated rows count as
often as they are stored; a source without terms is compared like any other; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarepoint.llm.storage import stored
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder

MIN_DOCS = 3
TOP_TERMS = 200
BLOCK_WORDS = 1 << 21

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# Only letters and what lies beyond ASCII belong to a term.
TERM_BYTES = bytes(b + 32 if b in UPPER else b if b in LOWER or b > 127 else 32 for b in range(256))

INDEX = "language int, term string, docs long, sources array<int>, counts array<long>"
INDEX_SCHEMA = pa.schema(
    {
        "language": pa.int32(),
        "term": pa.string(),
        "docs": pa.int64(),
        "sources": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)
FOUND = "source int, other int, term string, value long"
FOUND_SCHEMA = pa.schema({"source": pa.int32(), "other": pa.int32(), "term": pa.string(), "value": pa.int64()})


def _add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the exact sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(values[order], starts) if len(keys) else values


def _postings(terms: np.ndarray, sources: np.ndarray, counts: np.ndarray, n_terms: int) -> list[pa.Array]:
    """Sources and counts as one list per term; the entries come in term order."""
    offsets = pa.array(np.searchsorted(terms, np.arange(n_terms + 1)), pa.int32())
    lists = ((sources, pa.int32()), (counts, pa.int64()))
    return [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in lists]


def _build_runs(groups: dict[tuple[str, str], tuple[int, int]], block_words: int):
    """Index blocks of documents in memory; ``groups`` numbers each source and its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            numbers = count()
            return defaultdict(lambda: defaultdict(numbers.__next__)), [], [], []

        def sorted_run() -> pa.RecordBatch:
            terms, doc = np.array(found, np.int64), np.repeat(np.arange(len(sizes)), sizes)
            entries = sorted((lang, term, k) for lang, words in index.items() for term, k in words.items())
            rank = np.empty(len(entries), np.int64)
            rank[[k for _, _, k in entries]] = np.arange(len(entries))
            terms = rank[terms]
            docs = np.bincount(np.unique(terms * len(sizes) + doc) // len(sizes), minlength=len(entries))
            n_groups = len(groups)
            pairs, counts = np.unique(terms * n_groups + np.array(sources)[doc], return_counts=True)
            columns = [
                pa.array([lang for lang, _, _ in entries], pa.int32()),
                pa.array([term.decode() for _, term, _ in entries], pa.string()),
                pa.array(docs, pa.int64()),
                *_postings(pairs // n_groups, pairs % n_groups, counts, len(entries)),
            ]
            return pa.RecordBatch.from_arrays(columns, schema=INDEX_SCHEMA)

        index, found, sizes, sources = fresh()
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("lang", "source", "text"))
            for lang, source, text in zip(*columns, strict=True):
                number, language = groups[lang, source]
                words = text.encode().translate(TERM_BYTES).split()
                found.extend(map(index[language].__getitem__, words))
                sizes.append(len(words))
                sources.append(number)
                if len(found) >= block_words:
                    yield sorted_run()
                    index, found, sizes, sources = fresh()
        if found:
            yield sorted_run()

    return run


def _merge_runs(n_groups: int, min_docs: int):
    """Add up equal terms, which come one after the other, and keep those of enough documents."""

    def merged(table: pa.Table) -> pa.RecordBatch:
        begins = _begins(table)
        starts = np.flatnonzero(begins)
        docs = np.add.reduceat(table["docs"].to_numpy(), starts)
        kept = docs >= min_docs
        lists = table["sources"].combine_chunks(), table["counts"].combine_chunks()
        row = np.repeat(np.cumsum(begins) - 1, lists[0].value_lengths().to_numpy())
        use = kept[row]
        place = (np.cumsum(kept) - 1)[row[use]]
        sources, counts = (values.flatten().to_numpy()[use] for values in lists)
        pairs, counts = _add_up(place * n_groups + sources, counts)
        rows = table.select(["language", "term"]).take(pa.array(starts[kept])).combine_chunks()
        columns = [rows["language"].combine_chunks(), rows["term"].combine_chunks(), pa.array(docs[kept])]
        columns += _postings(pairs // n_groups, pairs % n_groups, counts, int(kept.sum()))
        return pa.RecordBatch.from_arrays(columns, schema=INDEX_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = INDEX_SCHEMA.empty_table()
        for batch in batches:
            table = pa.concat_tables([rest, pa.Table.from_batches([batch.cast(INDEX_SCHEMA)])])
            last = int(np.flatnonzero(_begins(table))[-1]) if len(table) else 0
            if last:
                yield merged(table.slice(0, last))
            rest = table.slice(last)
        if len(rest):
            yield merged(rest)

    return run


def _begins(table: pa.Table) -> np.ndarray:
    """Whether a row's language or term differs from the row before."""
    begins = np.ones(len(table), bool)
    if len(table) > 1:
        begins[1:] = False
        for name in ("language", "term"):
            column = table[name].combine_chunks()
            changes = pc.not_equal(column.slice(1), column.slice(0, len(table) - 1))
            begins[1:] |= changes.to_numpy(zero_copy_only=False)
    return begins


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(1e9 * (count + 1) / size)`` in steps that stay within 64 bits."""
    whole, rest = np.divmod((count + 1) * 32_000, size)
    return 1 + whole * 31_250 + rest * 31_250 // size


def value(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _best(found: pa.Table, top: int) -> pa.Table:
    """Each source's terms of highest value; equal ones in the order of their bytes."""
    order = [("source", "ascending"), ("value", "descending"), ("term", "ascending")]
    found = found.take(pc.sort_indices(found, sort_keys=order))
    sources = found["source"].to_numpy()
    place = np.arange(len(found)) - np.searchsorted(sources, sources)
    return found.filter(pa.array(place < top))


def _compare(languages: np.ndarray, sizes: np.ndarray, language_sizes: np.ndarray, top: int):
    """Sum up what a part of the terms adds to every pair of sources, and keep each source's best terms.

    A source has the number of its language and a size, the divisor of its shares; so has a language.
    """
    n_sources = len(sizes)
    none = share(np.zeros_like(sizes), sizes)  # the share of a term that the source lacks
    members = [np.flatnonzero(languages == k) for k in range(len(language_sizes))]

    def one_sided(source: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for own in np.unique(source):
            held, times = np.unique(counts[source == own], return_counts=True)
            p, others = share(held, sizes[own])[:, None], members[languages[own]]
            q, times = none[others], times[:, None]
            yield own * n_sources + others, (times * (value(p, q) - value(none[own], q))).sum(0)
            yield others * n_sources + own, (times * (value(q, p) - value(q, none[own]))).sum(0)

    def both_sided(row: np.ndarray, source: np.ndarray, p: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for step in range(1, len(row)):
            left = np.flatnonzero(row[step:] == row[:-step])
            if not len(left):
                return
            for a, b in ((left, left + step), (left + step, left)):
                without_a, without_b = none[source[a]], none[source[b]]
                more = value(p[a], p[b]) - value(p[a], without_b)
                more += value(without_a, without_b) - value(without_a, p[b])
                yield source[a].astype(np.int64) * n_sources + source[b], more

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.empty(0, np.int64), np.empty(0, np.int64)
        best, least = FOUND_SCHEMA.empty_table(), np.full(n_sources, -1)
        for batch in batches:
            if not len(batch):
                continue
            lengths = batch.column("sources").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(batch)), lengths)
            source, counts = (batch.column(c).flatten().to_numpy() for c in ("sources", "counts"))
            p = share(counts, sizes[source])
            parts = [sums, *one_sided(source, counts), *both_sided(row, source, p)]
            sums = _add_up(*(np.concatenate(x) for x in zip(*parts, strict=True)))

            total = np.add.reduceat(counts, np.cumsum(lengths) - lengths)
            q = share(total, language_sizes[batch.column("language").to_numpy()])[row]
            worth = value(p, q)
            use = (p > q) & (worth >= least[source])
            more = [source[use], np.zeros(use.sum(), np.int32), batch.column("term").take(pa.array(row[use]))]
            best = _best(pa.concat_tables([best, pa.table([*more, worth[use]], schema=FOUND_SCHEMA)]), top)
            of, last, n = np.unique(best["source"].to_numpy()[::-1], return_index=True, return_counts=True)
            least[of[n == top]] = best["value"].to_numpy()[::-1][last[n == top]]
        yield from best.to_batches()
        terms = pa.nulls(len(sums[0]), pa.string())
        pairs = [sums[0] // n_sources, sums[0] % n_sources]
        pairs = [pa.array(x, pa.int32()) for x in pairs]
        yield pa.RecordBatch.from_arrays([*pairs, terms, pa.array(sums[1])], schema=FOUND_SCHEMA)

    return run


def audit_sources(
    docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets a language's sources apart.

    Part ``pair`` ranks the other sources by their distance, part ``term`` the ``top`` terms that the source
    uses more than its language. The names of all sources pass through the driver, as every pair of sources
    is a row of the result.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "sources")
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    names = sorted(map(tuple, texts.select("lang", "source").distinct().collect()))
    number = {lang: k for k, lang in enumerate(sorted({lang for lang, _ in names}))}
    groups = {name: (k, number[name[0]]) for k, name in enumerate(names)}
    runs = texts.mapInArrow(_build_runs(groups, block_words), INDEX)
    shards = runs.repartition("language", "term").sortWithinPartitions("language", "term")
    index = stored(shards.mapInArrow(_merge_runs(len(groups), min_docs), INDEX), f"{folder}/index")

    n_terms = dict(index.groupBy("language").count().collect())
    held = index.select(F.explode(F.arrays_zip("sources", "counts")).alias("held")).select("held.*")
    totals = dict(held.groupBy("sources").agg(F.sum("counts")).collect())
    languages = np.array([k for _, k in groups.values()], np.int64)
    sums = np.array([totals.get(k, 0) for k in range(len(names))], np.int64)
    terms = np.array([n_terms.get(k, 0) for k in range(len(number))], np.int64)
    language_sums = np.zeros(len(number), np.int64)
    np.add.at(language_sums, languages, sums)
    sizes = np.maximum(sums + terms[languages], 1)
    compare = _compare(languages, sizes, np.maximum(language_sums + terms, 1), top)
    found = stored(index.mapInArrow(compare, FOUND), f"{folder}/found")

    none = share(np.zeros_like(sizes), sizes)
    rows = [(k, *name, int(none[k]), int(terms[languages[k]])) for k, name in enumerate(names)]
    own = spark.createDataFrame(rows, "number int, lang string, source string, p long, terms long")
    other = own.select(F.col("number").alias("other"), "lang", F.col("source").alias("item"), F.col("p").alias("q"))
    missing = F.expr("terms * ((p - q) * (p - q) div q)")
    corrections = found.where("term is null").groupBy(F.col("source").alias("number"), "other")
    pairs = (
        own.join(other, "lang")
        .where("number != other")
        .join(corrections.agg(F.sum("value").alias("more")), ["number", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (missing + F.coalesce("more", F.lit(0))).alias("value"))
    )
    typical = (
        found.where("term is not null")
        .select(F.col("source").alias("number"), F.col("term").alias("item"), "value")
        .join(own.select("number", "lang", "source"), "number")
        .select("lang", "source", F.lit("term").alias("part"), "item", "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    best = typical.withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(best)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ, per language."""
    return audit_sources(load(spark, tables_dir, "documents"))
