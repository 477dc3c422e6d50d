"""The stages from raw documents to a training mix, alone on odd rows and together on a table."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from rarepoint.llm import decontaminate, exact_dedup, mixing, simhash

# Made-up texts; the columns after source clash with names that the stages use inside.
COLUMNS = (
    "doc_id long, text string, source string, mixed_copies int, mixed_copy int, mixed_id int, "
    "kept string, row int, component_id string, contaminated string"
)
PASSAGE = " ".join(f"item{i}" for i in range(12))


def documents(spark, rows):
    return spark.createDataFrame([(*row, 7, 8, 9, "k", 1, "c", "x") for row in rows], COLUMNS)


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is not None, i))


@pytest.fixture
def odd(spark):
    words = " ".join(f"word{i % 37}x{i % 11}" for i in range(300))
    return documents(spark, [
        (1, words, "a"), (2, words.replace(" ", "\n"), "a"), (3, words + " end", "b"), (4, None, "b"),
        (5, "", None), (6, f"before {PASSAGE} after", None), (None, f"null id {PASSAGE}", "b"),
        (2**53 + 1, "a large id", "a"),
    ])


def test_dropping_stages_on_odd_rows(spark, odd):
    kept = exact_dedup.drop_copies(odd)
    assert kept.schema == odd.schema
    assert ids(kept) == [None, 1, 3, 4, 6, 2**53 + 1]
    kept = simhash.keep_one_per_group(odd)
    assert kept.schema == odd.schema
    assert ids(kept) == [None, 1, 4, 6, 2**53 + 1]
    benchmark = spark.createDataFrame([("q", PASSAGE), ("n", None)], "item_id string, text string")
    kept = decontaminate.drop_contaminated(odd, benchmark)
    assert kept.schema == odd.schema
    assert ids(kept) == [None, 1, 2, 3, 4, 5, 2**53 + 1]


def test_mix_repeats_documents_as_planned(spark, odd):
    plan = {r["doc_id"]: r["copies"] for r in mixing.mix(odd).where("size > 0").collect()}
    taken = mixing.take_copies(odd)
    assert taken.columns == odd.columns
    counts = Counter(r["doc_id"] for r in taken.collect())
    want = {i: n for i, n in plan.items() if i is not None and n}
    assert counts == Counter({**want, None: 1, 4: 1, 5: 1})
    assert {r["mixed_copy"] for r in taken.collect()} == {8}


def test_stages_on_an_empty_table(spark):
    empty = documents(spark, [])
    benchmark = spark.createDataFrame([("q", PASSAGE)], "item_id string, text string")
    assert exact_dedup.drop_copies(empty).count() == 0
    assert simhash.keep_one_per_group(empty).count() == 0
    assert decontaminate.drop_contaminated(empty, benchmark).count() == 0
    assert mixing.take_copies(empty).count() == 0


def test_whole_pipeline(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == docs.columns
    once = mixed.dropDuplicates(["doc_id"])
    # Every row is an unchanged document, and nothing that a stage removes is left.
    assert once.join(docs, docs.columns[:2]).count() == once.count() > 0
    assert exact_dedup.mark_copies(once).where("not kept").count() == 0
    assert simhash.group_near_copies(once).where("doc_id != component_id").count() == 0
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert decontaminate.mark_contaminated(once, benchmark).where("contaminated").count() == 0
