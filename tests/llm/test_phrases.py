"""Collocations against a brute-force count of all phrases."""

import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from rarepoint.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def brute_force(rows, min_count, top):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    covered = set()
    for (lang, words), f in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                if 100 * f >= 80 * counts[lang, words[i : i + n]]:
                    covered.add((lang, words[i : i + n]))
    rows = []
    for (lang, words), a in found.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("block_words", [1 << 21, 500])
def test_collocations_of_documents(spark, data_root, block_words):
    table = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "lang")
    rows = [tuple(r) for r in table.limit(300).collect()]
    # Made-up texts: words that differ only outside A-Z, spaces beyond ASCII, phrases that repeat themselves.
    texts = ["Ab ab AB ab ab ab ab. ab", "é É b c d\te  f", None, "", "x y z! x y z w, x y z w" * 9, "q" * 9000]
    rows += [(k, t, lang) for k, t in enumerate(texts * 5) for lang in (None, "en")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clashing = docs.selectExpr("*", "1 AS n", "2 AS block", "'x' AS phrase", "'y' AS word")
    found = phrases.collocations(clashing, 8, 4, 150, block_words).orderBy("lang", "rank").collect()
    want = brute_force(rows, 8, 150)
    assert len(want) > 200
    assert [tuple(r) for r in found] == want


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_of_a_long_block_stay_short():
    # Spark reads thousands of stored rows at a time, so a row may hold only a few thousand values.
    rng = np.random.default_rng(3)
    shards = np.sort(rng.integers(0, phrases.SHARDS, 400_000))
    ids = np.arange(400_000, dtype=np.int32)
    rows = phrases._block_rows(7, np.repeat(ids, 3), shards, first=ids, second=ids, n=ids)
    for column, size in (("entries", 1_200_000), ("first", 400_000), ("n", 400_000)):
        lists = rows[column].combine_chunks()
        assert pc.max(pc.list_value_length(lists)).as_py() <= 4096
        assert len(lists.flatten()) == size
