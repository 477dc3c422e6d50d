"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text becomes the set of n-grams it contains: character trigrams, hashed into a table of fixed
size, and patterns of repetition (for each run of eight word trigrams, which of them occurred in
the text before). Each n-gram is scaled by the log of how much more often good texts contain it than
bad ones, counted over all labelled training texts. A linear hinge-loss model on the scaled
indicators, fitted by dual coordinate descent, gives the score.

The fit itself runs in one task on at most ``FIT_ROWS`` training texts, half of them from each class,
drawn by a hash of their ids; everything else covers all rows.

Nulls and odd rows: a null text counts as empty; empty texts get the model's base score; labels that
are null are ignored, repeated labels of one id count as their largest; rows that repeat an id are
scored one by one. Without any labels every text scores 0.5.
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
from rarepoint.workdir import checkpoint

FIT_ROWS = 8000
FOLDS, HELD_OUT_FOLD = 3, 1
PATTERN = 8
TABLE = 1 << 16  # features, so that one fits two bytes; the last 2**PATTERN are repetition patterns
TRIGRAMS = TABLE - (1 << PATTERN)
PIECE = 1 << 20  # bytes looked at together, so a very long text needs little memory
EPOCHS = 12
MARGIN_SCALE = 4.0


def ngram_set(text: str | None) -> np.ndarray:
    """The sorted features of a text, as two-byte integers."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    present = np.zeros(TABLE, bool)
    for at in range(0, len(data) - 2, PIECE):
        piece = data[at : at + PIECE + 2].astype(np.uint32)
        code = piece[:-2] | piece[1:-1] << np.uint32(8) | piece[2:] << np.uint32(16)
        mixed = (code * np.uint32(2654435761)) >> np.uint32(16)
        present[(mixed * np.uint32(TRIGRAMS)) >> np.uint32(16)] = True
    words = (text or "").split()
    if len(words) >= PATTERN + 2:
        code = np.fromiter(map(hash, words), np.int64, len(words))
        triple = (code[:-2] * 31 + code[1:-1]) * 31 + code[2:]
        again = np.ones(len(triple), np.uint32)
        again[np.unique(triple, return_index=True)[1]] = 0
        last = len(again) - PATTERN + 1
        pattern = sum(again[k : k + last] << np.uint32(k) for k in range(PATTERN))
        present[TRIGRAMS + pattern] = True
    return np.flatnonzero(present).astype("<u2")


@dataclass
class Model:
    """Weights per feature, the squares that scale a text to unit length, and the base score."""

    weights: np.ndarray
    squares: np.ndarray
    base: float

    def score(self, features: np.ndarray) -> float:
        length = np.sqrt(self.squares[features].sum()) or 1.0
        margin = self.weights[features].sum() / length + self.base
        return float(1 / (1 + np.exp(-np.clip(MARGIN_SCALE * margin, -30, 30))))


def log_count_ratio(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Per feature, the log ratio of its share among good and among bad texts, smoothed by one."""
    return np.log((good + 1) / (good + 1).sum()) - np.log((bad + 1) / (bad + 1).sum())


def fit(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, epochs: int = EPOCHS) -> Model:
    """Dual coordinate descent for the hinge loss; both classes weigh the same in total."""
    weights, base = np.zeros(TABLE), 0.0
    sign = np.where(good, 1.0, -1.0)
    limit = np.where(good, 1 / max(1, good.sum()), 1 / max(1, (~good).sum())) * len(rows) / 2
    alpha = np.zeros(len(rows))
    scaled = []
    for features in rows:
        x = ratio[features]
        scaled.append((x / (np.sqrt((x * x).sum()) or 1.0)).astype(np.float32))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, x = rows[i], scaled[i]
            slope = sign[i] * (weights[features] @ x + base) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), limit[i])
            if step := (new - alpha[i]) * sign[i]:
                weights[features] += step * x
                base += step
                alpha[i] = new
    return Model(weights * ratio, ratio * ratio, base)


def _count_by_class(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, TABLE), np.int64)
    for batch in batches:
        for good, features in zip(batch["quality"], batch["features"], strict=True):
            counts[int(good), np.frombuffer(features, "<u2")] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]})


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, quality 0 or 1)."""

    def features_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [ngram_set(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": features})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = checkpoint(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInPandas(features_of, f"doc_id {id_type}, features binary")
        .join(known, "doc_id")
    )
    counts = (
        rows.select("quality", "features")
        .mapInPandas(_count_by_class, "feature int, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toPandas()  # one row per feature, at most TABLE
    )
    if counts.empty:
        return Model(np.zeros(TABLE), np.zeros(TABLE), 0.0)
    by_class = np.zeros((2, TABLE))
    by_class[:, counts["feature"]] = counts[["bad", "good"]].to_numpy().T
    ratio = log_count_ratio(by_class[1], by_class[0])

    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches))
        texts = [np.frombuffer(f, "<u2") for f in sample["features"]]
        model = fit(texts, sample["quality"].to_numpy() == 1, ratio)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "base": [model.base]})

    sample = bounded_sample(rows, "quality", fit_rows // 2).select("quality", "features")
    found = sample.coalesce(1).mapInPandas(fit_sample, "weights binary, base double").first()
    return Model(np.frombuffer(found["weights"]), ratio * ratio, found["base"])


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that is never learned from."""
    fold = F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS
    return fold == HELD_OUT_FOLD


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``."""
    model = train(docs.where(~held_out(F.col("doc_id"))), labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.score(ngram_set(t)) for t in batch.pop("text")]
            yield batch.assign(score=scores)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select(id_text(), held_out(F.col("doc_id")).alias("held_out"), "text")
        .mapInPandas(run, "doc_id string, held_out boolean, score double")
        .withColumn("doc_id", F.col("doc_id").cast(id_type))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, all columns as they are; rows without an id stay."""
    bad = score_quality(docs, labels).where("predicted = 0 and doc_id is not null")
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of the table."""
    return score_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
