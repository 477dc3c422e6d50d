"""Classifiers by held-out accuracy, archives and token files by round trip, mixing by its laws."""

import gzip
import io
import os
import random

import numpy as np
import pytest

from rarepoint.llm import language, mixing, quality, repeated_spans, simhash, storage, token_files, token_scan, warc
from rarepoint.plans.tables import load


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quality_on_held_out_documents(spark, tables):
    labels = load(spark, tables, "labels").where("quality is not null")
    scored = quality.document_quality(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 80
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95


def test_quality_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality.score_quality(docs, labels).collect()] == [0.5] * 3


def test_language_of_documents_and_of_mixed_text(spark, tables):
    docs = load(spark, tables, "documents")
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held_out = found[found["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.95

    rows = docs.where("length(text) > 400").orderBy("doc_id").limit(300).toPandas()
    field = language.learn(list(rows["text"][50:]), list(rows["lang"][50:]))
    parts = [(t.split()[:12], x) for t, x in zip(rows["text"][:50], rows["lang"][:50], strict=True)]
    words, text = language.Words.of([" ".join(" ".join(p) for p, _ in parts)])
    chosen = [field.languages[k] for k in field.label(words, text).argmax(axis=1)]
    truth = [x for p, x in parts for w in p for _ in range(len(language.Words.of([w])[0]))]
    assert np.mean([a == b for a, b in zip(chosen, truth, strict=True)]) > 0.8
    assert field.identify([None, "", "12 -", rows["text"][0]])[:3] == [("und", 0.0)] * 3


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(k, "w " * draw.randrange(60), draw.choice("aaaaaaaabbc")) for k in range(900)]
    rows += [(2000, None, "b"), (2001, "w", None), (2001, "w", None), (None, "w w", "a")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    # The small sources stop at three times their size and "a" takes what is left.
    total = sum(size.values())
    shares = {"a": 5, "b": 2, "c": 1, None: 5}
    target, capped = {}, set()
    while True:
        rest = total - sum(3 * size[s] for s in capped)
        weight = sum(w for s, w in shares.items() if s not in capped)
        target = {s: 3 * size[s] if s in capped else rest * w / weight for s, w in shares.items()}
        above = {s for s in shares if target[s] > 3 * size[s]}
        if not above:
            break
        capped |= above
    got = found.groupby("source_size").agg({"target": "first", "taken": "sum"})
    for source, aim in target.items():
        assert got.loc[size[source], "target"] == pytest.approx(aim)
        assert got.loc[size[source], "taken"] == pytest.approx(aim, abs=5)


@pytest.mark.parametrize("long_words", [300, 900, 2700])
def test_mix_meets_targets_beside_one_long_document(spark, long_words):
    # 60 sources each; short documents alone, or with the long one, can meet every target.
    draw = random.Random(long_words)
    rows = []
    for source in range(60):
        sizes = [long_words, *(draw.randrange(5, 40) for _ in range(120))]
        rows += [(1000 * source + k, "w " * n, f"{source:02}") for k, n in enumerate(sizes)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    found["source"] = found["doc_id"] // 1000
    got = found.groupby("source").agg({"target": "first", "taken": "sum"})
    assert len(got) == 60 and (got["taken"] - got["target"]).abs().max() <= 20
    # Short documents are copied alike, whatever their length.
    short = found[found["size"] < 40]
    rates = short.groupby(["source", short["size"] < 20])["copies"].mean().unstack()
    assert (rates[True] - rates[False]).abs().mean() < 0.05


def test_archives_round_trip(spark, scratch):
    long = "päge\r\n\r\n" * 30
    rows = [(5, "http://a", long), (3, "http://b", long), (9, None, long), (1, "c", "x"), (2, "d", "x")]
    rows += [(7, "e", None), (8, "f", "y" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/whole")
    index = warc.normalise(spark, f"{scratch}/whole", f"{scratch}/single")
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {5: 3, 9: 3}
    for page, _, html in rows:
        data = (html or "").encode()
        assert found[page]["payload_bytes"] == len(data)
        if page not in (5, 9):
            assert bytes(found[page]["payload"]) == data
    for row in index.collect():
        with open(row["archive"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["length"])).startswith(b"WARC/1.1\r\n")


def test_broken_archives_are_reported():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    packed = gzip.compress(record) + gzip.compress(record * 2)
    assert list(warc.split_records(io.BytesIO(packed))) == [record[:-4]] * 3
    with pytest.raises(ValueError):
        list(warc.split_records(io.BytesIO(packed[:-9])))


def test_token_counts_across_blocks(spark, scratch):
    os.makedirs(f"{scratch}/tokens")
    sizes = {"a": [3, 0, 25, 1, 0], "b": [40], "c": [], "d": [0, 0, 7]}
    for name, lengths in sizes.items():
        ids = [x for n in lengths for x in [*([5] * n), 9]]
        if name == "d":
            ids.pop()  # the last document is not closed
        np.array(ids, "<u2").tofile(f"{scratch}/tokens/{name}.bin")
    found = token_scan.count_tokens(spark, f"{scratch}/tokens", 9, scratch, block_tokens=4).collect()
    got = sorted((r["file"][-5], r["place"], r["n_tokens"]) for r in found)
    assert got == sorted((f, k, n) for f, lengths in sizes.items() for k, n in enumerate(lengths))


def test_documents_written_as_token_files(spark):
    texts = ["One two, three's 45!", "", None, "\u00e9t\u00e9 \u4e2d " * 5000, "One two, three's 45!"]
    ids = [2**53 + 1, 2, None, 4, 4]
    docs = spark.createDataFrame(
        [(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, place int, name string"
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = token_files.byte_pair_encoder(path)
    want = [(i, len(encode(t or ""))) for i, t in zip(ids, texts)]
    found = [tuple(r) for r in token_files.count_document_tokens(docs, path).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert token_files.count_document_tokens(docs.limit(0), path).count() == 0


def test_large_ids_beside_null_ids(spark):
    ids = [None, 2**53 + 1, 2**53 + 3]
    rows = [(i, f"some words of document {i} " * 9, "en", 1) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").coalesce(1)
    for found in (
        quality.score_quality(docs, docs.select("doc_id", "quality")),
        language.identify_languages(docs),
        simhash.fingerprints(docs),
        repeated_spans.cut_repeats(docs),
    ):
        assert {r["doc_id"] for r in found.collect()} == set(ids)
        assert found.schema["doc_id"] == docs.schema["doc_id"]


def test_s3_paths_of_spark():
    store, path = storage.file_store("s3a://bucket/a/b?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/a/b")
