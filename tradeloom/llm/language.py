"""Language identification: averaged hashed subword embeddings with a linear softmax.

Subwords are runs of three and four bytes of the lower-cased text, hashed to
buckets.  A text is the mean of its buckets' embeddings; a linear layer turns it
into a probability per language.  Both are trained by stochastic gradient
descent in numpy.  Held-out documents set the temperature, so that scores are
probabilities, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.llm.common import hash_fraction, text_slices

BUCKETS = 1 << 13
BLOCK = 1 << 20
UNKNOWN = "und"
NEW_COLUMNS = {"lang_pred": T.StringType(), "score": T.DoubleType(), "accepted": T.BooleanType()}


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket occurs in the whole text, which counts in blocks to bound memory."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK + 3].astype(np.uint32)
        threes = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        fours = threes[:-1] | part[3:] << np.uint32(24)
        for codes, factor in ((threes, 2654435761), (fours, 2246822519)):
            hashed = (codes[:BLOCK] * np.uint32(factor)) >> np.uint32(19)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds the product of embeddings and linear layer: a row per bucket, a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its probability and whether it is accepted; ``und`` for texts without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = subword_counts(text)
        chances = softmax((counts @ self.weights / max(1, counts.sum()) / self.temperature)[None])[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least_score)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, wanted: np.ndarray, languages: tuple[str, ...], width: int = 16, epochs: int = 30, rate: float = 30.0) -> LanguageModel:
    """Fit embeddings and linear layer on subword shares, then calibrate on every fifth row."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(rows))
    held, used = order[::5], np.delete(order, np.s_[::5])
    embeddings = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    linear = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(used), 64):
            some = used[at : at + 64]
            shares = rows[some].astype(np.float32)
            mean = shares @ embeddings
            error = softmax(mean @ linear)
            error[np.arange(len(some)), wanted[some]] -= 1
            error /= len(some)
            to_mean = error @ linear.T
            linear -= step / 10 * mean.T @ error
            embeddings -= step * shares.T @ to_mean
    weights = embeddings @ linear
    held = held if len(held) else order
    logits, right = rows[held].astype(np.float32) @ weights, wanted[held]
    grid = 2.0 ** np.arange(-4, 5, 0.5)
    losses = [-np.log(softmax(logits / t)[np.arange(len(held)), right] + 1e-9).mean() for t in grid]
    temperature = float(grid[int(np.argmin(losses))])
    chances = softmax(logits / temperature)
    sure = chances.max(axis=1)[chances.argmax(axis=1) == right]
    least = min(0.5, float(np.quantile(sure, 0.002))) if len(sure) else 0.0
    return LanguageModel(languages, weights, temperature, least)


def fit_language_model(docs: DataFrame, usable: Column | None = None, sample_docs: int = 4_000) -> LanguageModel:
    """Learn from about ``sample_docs`` documents with a language, as many of each language where there are.

    ``usable`` limits what may be learned from.  Rows without text or language teach nothing; without any
    usable row the model knows no language and predicts ``und``.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    known = known.where(F.coalesce(usable, F.lit(False))) if usable is not None else known
    sizes = {lang: n for lang, n in known.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample_docs / len(sizes) / n)))
    sample = known.where(hash_fraction(F.col("doc_id"), seed=4) < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            shares = [(c := subword_counts(text)) / max(1, c.sum()) for text in rows.column("text").to_pylist()]
            packed = [share.astype(np.float16).tobytes() for share in shares]
            yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(packed, pa.binary())], ["lang", "shares"])

    table = sample.mapInArrow(count, "lang string, shares binary").toArrow()
    languages = tuple(sizes)
    rows = np.frombuffer(b"".join(table["shares"].to_pylist()), np.float16).reshape(-1, BUCKETS)
    return train(rows, np.array([languages.index(lang) for lang in table["lang"].to_pylist()], np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and accepted added, or replaced where such columns exist.

    Texts that are null or have no letter get ``und``, score 0 and are not accepted.  A prediction reads the
    whole text and nothing else, so repeated rows get the same one.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices([batch]):
                found = [model.predict(text) for text in rows.column("text").to_pylist()]
                added = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, *NEW_COLUMNS])

    kept = docs.drop(*NEW_COLUMNS)
    new = [T.StructField(name, kind) for name, kind in NEW_COLUMNS.items()]
    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, *new]))
