"""Harmonic packing of tokenised documents into training sequences.

A sequence holds ``capacity`` tokens. Lengths fall into classes of ``capacity / 1``, ``capacity / 2``,
``capacity / 4`` and so on, and a sequence takes a fixed number of pieces of one class: 1, 2, 4, ...
Documents are cut into pieces that have exactly these lengths, so full sequences need no padding. Every
task fills its own sequences while it reads, without a shuffle, and holds one open sequence per class. What
is open at its end is put together by falling length, which leaves at most one short sequence for each
power of two below the capacity; as their lengths are powers of two, they need no padding either.

Nulls and odd rows: a null or empty text is one end-of-document token; rows with a null or repeated id are
documents of their own; a very long text is cut like any other; other columns are ignored; an empty table
gives an empty result. Which documents share a sequence depends on how the rows are dealt out, so store the
result if it is used more than once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarepoint.plans.tables import load

CAPACITY = 2048
END_OF_DOCUMENT = 1
TOKEN_BYTES = 4  # ids are little-endian unsigned 32-bit integers
CACHED_WORDS = 400_000
CACHED_LENGTH = 40
STOPS = ".,;:!?"


def token_bytes(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(TOKEN_BYTES, "little") for i in ids)


class WordTokens(dict):
    """The tokens of words, kept because the same words come again and again.

    Only for tokenizers whose tokens never cross white space and ignore case, as those with word ends do.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(STOPS)
        if stem and stem != word and stem[-1].isalnum():
            found = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha() and not word.islower():
            found = self[word.lower()]
        elif word.isascii() and word.isalpha():  # nothing to normalise or to split
            found = token_bytes([token.id for token in self.model.tokenize(word)])
        else:
            found = token_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, WordTokens] = {}  # Python workers serve many tasks


def word_tokens(path: str) -> WordTokens:
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]


class Sequences:
    """Fills sequences with pieces whose lengths are powers of two."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc: object, ids: bytes) -> None:
        total, start, length = len(ids) // TOKEN_BYTES, 0, self.capacity
        while start < total:
            while length > total - start:
                length >>= 1
            part = ids[start * TOKEN_BYTES : (start + length) * TOKEN_BYTES]
            pieces = self.open.setdefault(length, [])
            pieces.append((doc, start, length, part, total))
            if len(pieces) * length == self.capacity:
                self.close(self.open.pop(length))
            start += length

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def close_all(self) -> None:
        """Falling powers of two always meet the next larger one, so every sequence fills exactly."""
        rest = [piece for length in sorted(self.open, reverse=True) for piece in self.open[length]]
        left, size, pieces = sum(p[2] for p in rest), self.capacity, []
        for piece in rest:
            pieces.append(piece)
            while size > left:
                size >>= 1
            if sum(p[2] for p in pieces) == size:
                self.close(pieces)
                left, pieces = left - size, []
        self.open = {}


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers; ``start`` counts its
    document's tokens before it, ``offset`` those of its sequence. ``tokenizer`` is the path of a
    tokenizer file that every executor can open.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = token_bytes([END_OF_DOCUMENT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(tokenizer).encode
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 40)
        id_type = None

        def finished() -> pa.RecordBatch:
            done, sequences.done = sequences.done, []
            types = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            columns = zip(*done, strict=True) if done else [[]] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            texts = batch.column("text")
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                sequences.add(doc, encode(text.as_py() or "") + end)
            yield finished()
        if id_type is not None:
            sequences.close_all()
            yield finished()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
        "offset long",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(load(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
