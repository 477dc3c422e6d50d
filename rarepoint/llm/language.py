"""Language identification with a linear-chain conditional random field over words.

Every word gets a language from its affixes, its character n-grams, its entry in a learned lexicon
and, through learned transitions, from the words around it; forward-backward gives the probability
of each language at each word. So text that switches languages is labelled word by word. A document
has the language with the largest sum of word probabilities, and the score is that language's share.

The field learns from at most ``FIT_ROWS`` whole documents per language. Their words are cut into runs
and dealt into mixed sequences, which teaches it how switches look. Words are labelled in sequences of
``SEQUENCE``; longer texts are several sequences.

Nulls and odd rows: a null text and a text without letters have the language ``und`` and score 0;
documents without a language are not learned from; rows that repeat an id are labelled one by one;
with nothing to learn from, every document is ``und``; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarepoint.llm.sampling import bounded_sample
from rarepoint.llm.storage import id_text
from rarepoint.plans.tables import load

FIT_ROWS = 400
FIT_CHARACTERS = 1 << 16
FOLDS, HELD_OUT_FOLD = 4, 2
UNKNOWN = "und"
SEQUENCE = 64
FEATURES = 1 << 16
PIECE = 1 << 19  # characters labelled together
EPOCHS, BATCH, RATE, SHRINK = 3, 128, 0.2, 1e-5

# Letters are a-z and every byte of a character beyond ASCII.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_LETTER[128:] = True


def _hashed(code: np.ndarray, kind: int) -> np.ndarray:
    mixed = (code.astype(np.uint64) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int32)


@dataclass
class Words:
    """Features of consecutive words: n-grams in one flat array with each word's part of it, and the
    two affixes and the lexicon entry in three columns."""

    grams: np.ndarray
    first: np.ndarray
    length: np.ndarray
    fixed: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of several texts in a row, and the place in ``texts`` each word comes from."""
        parts = [b"  "]
        parts += [t.lower().encode("utf-8", "replace") + b"   " for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8)
        letter = IS_LETTER[data]
        data = np.where(letter, data, 32).astype(np.uint64)
        edge = np.diff(letter.astype(np.int8))
        start, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
        at = np.flatnonzero(letter)
        grams = _hashed(data[at - 1] | data[at] << np.uint64(8) | data[at + 1] << np.uint64(16), 1)
        length = end - start
        prefix = data[start] | data[start + 1] << np.uint64(8) | data[start + 2] << np.uint64(16)
        suffix = data[end - 1] | data[end - 2] << np.uint64(8) | data[end - 3] << np.uint64(16)
        # A word's entry is the sum of its bytes, each times an odd number for its place.
        place = at - np.repeat(start, length)
        factor = (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spelled = (data[at] + np.uint64(7)) * factor
        first = np.cumsum(length) - length
        whole = np.add.reduceat(spelled, first) if len(first) else np.zeros(0, np.uint64)
        fixed = np.stack([_hashed(prefix, 2 << 24), _hashed(suffix, 3 << 24), _hashed(whole, 4)], axis=1)
        text_ends = np.cumsum([len(p) for p in parts])
        return cls(grams, first, length, fixed), np.searchsorted(text_ends[1:], start, "right")

    def take(self, words: np.ndarray) -> Words:
        length = self.length[words]
        first = np.cumsum(length) - length
        inside = np.arange(length.sum()) - np.repeat(first, length)
        return Words(self.grams[np.repeat(self.first[words], length) + inside], first, length, self.fixed[words])

    def __len__(self) -> int:
        return len(self.length)


@dataclass
class Field:
    """Weights of features and transitions for each language."""

    languages: list[str]
    features: np.ndarray
    steps: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.features[words.grams], words.first, axis=0)
        return scores + self.features[words.fixed].sum(axis=1)

    def forward_backward(self, scores: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Language probabilities at each place of padded sequences, and the messages behind them.

        ``scores`` is (places, sequences, languages); ``size`` counts each sequence's words.
        """
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        steps = np.exp(self.steps)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            ahead[t] = ahead[t - 1] @ steps * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(len(local) - 2, -1, -1):
            back[t] = (back[t + 1] * local[t + 1]) @ steps.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
            back[t, size <= t + 1] = 1  # nothing follows the last word
        both = ahead * back
        return both / both.sum(axis=2, keepdims=True), ahead, back * local

    def expected_steps(self, ahead: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """How often each language is expected to follow each other one, in full sequences."""
        pairs = ahead[:-1, :, :, None] * np.exp(self.steps) * follows[1:, :, None, :]
        return (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))

    def label(self, words: Words, text: np.ndarray) -> np.ndarray:
        """The probability of each language at each word. No sequence crosses from text to text."""
        n = len(words)
        begins = np.concatenate(([True], text[1:] != text[:-1]))
        place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        place %= SEQUENCE
        row = np.cumsum(place == 0) - 1
        scores = np.zeros((SEQUENCE, row[-1] + 1, len(self.languages)), np.float32)
        scores[place, row] = self.word_scores(words)
        return self.forward_backward(scores, np.bincount(row))[0][place, row]

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of whole texts."""
        totals = np.zeros((len(texts), len(self.languages)))
        group, owners, size = [], [], 0

        def add_group() -> None:
            words, text = Words.of(group)
            if len(words) and self.languages:
                found, owner = self.label(words, text), np.array(owners)[text]
                for k in range(len(self.languages)):
                    totals[:, k] += np.bincount(owner, found[:, k], len(texts))

        for k, text in enumerate(texts):
            if not any(map(str.isalpha, text or "")):
                continue
            for at in range(0, len(text), PIECE):
                group.append(text[at : at + PIECE])
                owners.append(k)
                size += len(group[-1])
                if size >= PIECE:
                    add_group()
                    group, owners, size = [], [], 0
        if group:
            add_group()
        return [
            (self.languages[int(t.argmax())], float(t.max() / t.sum())) if t.any() else (UNKNOWN, 0.0)
            for t in totals
        ]


def learn(texts: list[str], languages: list[str], epochs: int = EPOCHS) -> Field:
    """Fit the field by gradient steps on the log-likelihood of mixed word sequences."""
    names = sorted(set(languages))
    words, text = Words.of(texts)
    truth, n = np.array([names.index(x) for x in languages])[text], len(names)
    field = Field(names, np.zeros((FEATURES, n), np.float32), np.zeros((n, n), np.float32))
    seen_features, seen_steps = np.full(field.features.shape, 1e-3, np.float32), np.full((n, n), 1e-3)
    draw = np.random.default_rng(0)
    for _ in range(epochs):
        cuts = np.cumsum(draw.integers(4, SEQUENCE, 1 + len(words) // 4))
        runs = np.split(np.arange(len(words)), cuts[cuts < len(words)])
        order = np.concatenate([runs[k] for k in draw.permutation(len(runs))])
        order = order[: len(order) // SEQUENCE * SEQUENCE] if len(order) >= SEQUENCE else order
        width = min(SEQUENCE, len(order))
        for at in range(0, len(order), BATCH * width):
            chosen = order[at : at + BATCH * width]
            chosen = chosen.reshape(-1, width).T.ravel()  # by place, then by sequence
            own, known = words.take(chosen), truth[chosen].reshape(width, -1)
            scores = field.word_scores(own).reshape(width, -1, n)
            found, ahead, follows = field.forward_backward(scores, np.full(known.shape[1], width))
            found = found.reshape(-1, n)
            found[np.arange(len(found)), known.ravel()] -= 1
            pairs = field.expected_steps(ahead, follows)
            np.subtract.at(pairs, (known[:-1].ravel(), known[1:].ravel()), 1)
            ids = np.concatenate([own.grams, own.fixed.ravel()])
            owner = np.concatenate([np.repeat(np.arange(len(own)), own.length), np.repeat(np.arange(len(own)), 3)])
            slope = np.stack([np.bincount(ids, found[owner, k], FEATURES) for k in range(n)], axis=1)
            slope = slope / known.shape[1] + SHRINK * field.features
            pairs = pairs / known.shape[1] + SHRINK * field.steps
            seen_features += slope**2
            seen_steps += pairs**2
            field.features -= (RATE * slope / np.sqrt(seen_features)).astype(np.float32)
            field.steps -= (RATE * pairs / np.sqrt(seen_steps)).astype(np.float32)
    return field


def train(docs: DataFrame, fit_rows: int = FIT_ROWS) -> Field:
    """Learn from ``docs`` (doc_id, text, lang); the fit runs in one task on a sample of at most ``fit_rows``
    documents per language and ``FIT_CHARACTERS`` from each of them."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches))
        field = learn(list(sample["text"]), list(sample["lang"]))
        weights = [field.features.tobytes()], [field.steps.tobytes()]
        yield pd.DataFrame({"languages": [field.languages], "features": weights[0], "steps": weights[1]})

    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    text = F.substring("text", 1, FIT_CHARACTERS).alias("text")
    sample = bounded_sample(known, "lang", fit_rows).select(text, "lang")
    schema = "languages array<string>, features binary, steps binary"
    found = sample.coalesce(1).mapInPandas(fit, schema).first()
    if not found:
        return Field([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    n = len(found["languages"])
    features = np.frombuffer(found["features"], np.float32).reshape(-1, n)
    return Field(list(found["languages"]), features, np.frombuffer(found["steps"], np.float32).reshape(n, n))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``."""
    field = train(docs.where(~held_out(F.col("doc_id"))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = field.identify(list(batch.pop("text")))
            yield batch.assign(lang_pred=[x for x, _ in found], score=[y for _, y in found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select(id_text(), held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInPandas(run, "doc_id string, held_out boolean, lang_pred string, score double")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document of the table."""
    return identify_languages(load(spark, tables_dir, "documents"))
