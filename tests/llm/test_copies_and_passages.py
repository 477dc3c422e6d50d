"""Exact and near copies, benchmark passages and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from rarepoint.llm import decontaminate, exact_dedup, repeated_spans, simhash

TEXT = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies with other spacing, edited copies, shared passages, a text
    that repeats itself, and odd rows."""
    draw = random.Random(3)
    words = ["ab", "Cd", "éf", "gh1", "ij", "the", "of", "x" * 9]

    def prose(n):
        return " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))

    rows = [prose(draw.randrange(3, 160)) for _ in range(30)]
    passage = prose(60)
    rows += [prose(20) + " " + passage + " " + prose(draw.randrange(30)) for _ in range(6)]
    rows += [rows[k].replace(" ", " \n", 3) for k in (1, 2, 31)] + [rows[1]] * 3
    rows += [rows[k] + " tail" for k in (3, 4, 32)]
    rows += [None, "", " ", "one", "ab " * 150, "z" * 700, prose(5000)]
    return [(3 * k + 1, t) for k, t in enumerate(rows)] + [(None, rows[5])]


def test_exact_copies(spark, texts):
    def norm(t):
        return re.sub(r"[\x20\x09-\x0D]+", " ", t or "")

    groups = defaultdict(list)
    for i, t in texts:
        groups[norm(t)].append(i)
    docs = spark.createDataFrame(texts, TEXT).selectExpr("*", "'x' AS digest", "1 AS run")
    found = exact_dedup.mark_copies(docs).collect()
    assert len(found) == len(texts)
    want = Counter()
    for i, t in texts:
        ids = groups[norm(t)]
        keep = min(x for x in ids if x is not None)
        want[i, keep, len(ids), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len(groups)


def test_near_copies(spark, texts):
    rows = [(i, t) for i, t in texts if i is not None]
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[b] < root[a]:
                    root[a], changed = root[b], True
    found = simhash.group_near_copies(spark.createDataFrame(texts, TEXT))
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found.collect() if r["doc_id"]}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in root}


def test_near_copies_are_not_broadcast(spark, texts, capsys):
    docs = spark.createDataFrame(texts, TEXT)
    found = simhash.fingerprints(docs).select("print").distinct()
    pairs = simhash.links(found)
    for table in (pairs, simhash._stars(pairs, larger=False), simhash.group_near_copies(docs)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan
        assert "Broadcast" not in plan


def test_anchors_cover_every_close_pair(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    every = set(base)
    for value in base:
        for flips in range(1, 6):
            every.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in every]
    pairs = {tuple(r) for r in simhash.links(spark.createDataFrame(signed, "print long")).collect()}
    flat = sorted(v for (v,) in signed)
    mask = (1 << 64) - 1
    want = {(a, b) for a in flat for b in flat if a < b and ((a ^ b) & mask).bit_count() <= 4}
    assert pairs == want


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 107), (103, 107)]
    found = simhash.components(spark.createDataFrame(chain, "a long, b long"))
    roots = {r["print"]: r["root"] for r in found.collect()}
    assert roots == {k: 1 for k in range(2, 41)} | {103: 100, 107: 100}


def test_benchmark_passages(spark, texts):
    def words(t):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    by_id = dict(texts)
    items = [(1, by_id[97]), (2, "unseen " * 12), (10, by_id[100]), (3, None), (4, "--"), (5, "one")]
    items += [(6, "Ab " * 11), (7, by_id[4][:40])]
    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1) if w else ():
            windows[tuple(w[k : k + n])].add(item)
    found = decontaminate.mark_contaminated(
        spark.createDataFrame(texts, TEXT), spark.createDataFrame(items, "item_id long, text string")
    )
    want = Counter()
    for i, t in texts:
        w, hit, seen = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    seen |= ids
        listed = ",".join(sorted(map(str, seen)))
        want[i, len(w), len(hit), len(seen), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)] += 1
    assert Counter(map(tuple, found.collect())) == want


def test_repeated_passages(spark, texts):
    span = repeated_spans.SPAN
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + span] for _, b in data for k in range(len(b) - span + 1))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - span + 1):
            if seen[b[k : k + span]] > 1:
                gone[k : k + span] = b"\1" * span
        runs = len(re.findall(b"\1+", gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        want[i, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = repeated_spans.cut_repeats(spark.createDataFrame(texts, TEXT)).drop("kept")
    assert Counter(map(tuple, found.collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], TEXT)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert exact_dedup.mark_copies(docs).count() == 0
    assert simhash.group_near_copies(docs).count() == 0
    assert decontaminate.mark_contaminated(docs, items).count() == 0
    assert repeated_spans.cut_repeats(docs).count() == 0
    one = spark.createDataFrame([(1, "a b c")], TEXT)
    assert decontaminate.mark_contaminated(one, items.limit(0)).first()["contaminated"] is False


def test_shingle_filter_follows_the_benchmark():
    sizes = [decontaminate.filter_size(n) for n in (0, 10**4, 10**5, 10**6, 10**9)]
    assert sizes == [1 << 14, 1 << 14, 1 << 15, 1 << 18, 1 << 18]
    assert sizes[3] * 64 >= 16 * 10**6
