"""Distances between sources and their typical terms against a brute-force count."""

import re
from collections import Counter, defaultdict

import pytest

from rarepoint.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(rows, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        typical = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [
                (-((p[s][t] - typical[t]) ** 2 // typical[t]), t)
                for t in kept
                if counts[lang, s][t] and p[s][t] > typical[t]
            ]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, i, -v, k) for k, (v, i) in enumerate(ranked, 1) if part == "pair" or k <= top]
    return sorted(out)


@pytest.mark.parametrize("block_words", [1 << 21, 700])
def test_sources_of_documents(spark, data_root, block_words):
    table = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [tuple(r) for r in table.select("doc_id", "text", "lang", "source").limit(400).collect()]
    # Made-up texts: odd letters, no letters at all, and languages with one source or without kept terms.
    texts = ["Éa b-C dÉ x", None, "", "12 -", "a a b A", "w" * 5000]
    rows += [(k, t, lang, s) for k, t in enumerate(texts) for lang in (None, "en") for s in (None, "", "src1", "é")]
    rows += [(1, "only here", "xx", "s"), (2, "nothing kept", "yy", "s"), (2, "at all", "yy", "t")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clashing = docs.selectExpr("*", "1 AS term", "2 AS language", "'x' AS value", "3 AS number")
    found = sorted(map(tuple, divergence.audit_sources(clashing, 3, 20, block_words).collect()))
    want = brute_force(rows, 20)
    assert len(want) > 1000
    assert found == want


def test_shares_stay_exact_for_large_counts():
    import numpy as np

    count, size = 7_654_321_098_765, 98_765_432_109_877
    assert divergence.share(np.array([count]), np.array([size]))[0] == 1 + 10**9 * (count + 1) // size


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
