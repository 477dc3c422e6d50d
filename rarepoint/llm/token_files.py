"""Documents as flat token files, and their token counts.

Every task writes the documents of a batch into one file: the ids of each document in turn, closed by an
end-of-document id. A manifest says which document lies where. ``token_scan`` reads such files.

Nulls and odd rows: a null or empty text has no tokens but its separator; rows keep their ids as they are,
null or repeated; a very long text is written like any other; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.llm.storage import file_store, stored
from rarepoint.llm.token_scan import count_tokens
from rarepoint.plans.tables import load
from rarepoint.workdir import fresh_folder

# How texts are split before byte pairs are merged, as the vocabulary expects it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 50256


def byte_pair_encoder(path: str):
    """The encoder of a vocabulary file with one base64 token and its id per line."""
    import tiktoken  # only this encoder needs it

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(k) for token, k in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary


def write_token_files(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write all documents as token files into ``folder``; return ``doc_id, name, place``.

    ``vocabulary`` is the path of the vocabulary file on every executor. ``name`` is a file and ``place``
    the document's number within it. A repeated task leaves a file that no row names.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(vocabulary)
        store, inner = file_store(folder)
        for batch in batches:
            name = f"{uuid.uuid4().hex}.bin"
            with store.open_output_stream(f"{inner}/{name}", compression=None) as out:
                for text in batch["text"]:
                    ids = encode(text.as_py() or "")
                    out.write(np.array([*ids, END_OF_DOCUMENT], "<u2").tobytes())
            places = pa.array(range(len(batch)), pa.int64())
            names = pa.array([name] * len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names, places], ["doc_id", "name", "place"])

    store, inner = file_store(folder)
    store.create_dir(inner)
    rows = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, name string, place long")
    return stored(rows, f"{folder}-manifest")


def count_document_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens`` per document, from token files written for it and scanned for separators."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "token-files")
    manifest = write_token_files(docs, f"{folder}/tokens", vocabulary)
    counts = count_tokens(spark, f"{folder}/tokens", END_OF_DOCUMENT, folder)
    name = F.substring_index("file", "/", -1).alias("name")
    return manifest.join(counts.select(name, "place", "n_tokens"), ["name", "place"]).select(
        "doc_id", "n_tokens"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document of the table; the vocabulary lies in the folder ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_document_tokens(load(spark, tables_dir, "documents"), vocabulary)
