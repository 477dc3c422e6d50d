"""Packed sequences against the tokenizer itself: every token once, in order, without padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rarepoint.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_full_sequence(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    odd = [(2**53 + 1, "It's don't ÉCOLE éa b\tc d İx ' 's..' a.,b 12.5! <|endoftext|> <|ENDOFTEXT|>"), (None, None)]
    odd += [(2**53 + 3, "x" * 30_000), (2**53 + 5, ""), (2**53 + 7, "ΑΣ ΑΣ. Σ.A ?!a's. O'S"), (2**53 + 9, " \n ")]
    docs = table.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    docs = docs.selectExpr("*", "1 AS start", "'x' AS ids")
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    tokenizer = Tokenizer.from_file(PATH)
    want = defaultdict(list)
    for doc, text in texts:
        want[doc].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.repartition(3), PATH, 256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, documents in want.items():
        for ids in documents:
            if len(documents) == 1:
                assert sum((p for _, p in sorted(pieces[doc, len(ids)])), []) == ids
    assert sum(map(len, (p for v in pieces.values() for _, p in v))) == sum(len(d) for v in want.values() for d in v)
    short = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
        short += at < 256
    assert short <= 3 * 8


def test_packing_without_rows_and_with_a_bad_capacity(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, PATH).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, PATH, 1000)
