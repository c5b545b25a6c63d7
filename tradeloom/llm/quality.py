"""Quality rules: text statistics, fixed limits and an isolation forest over the statistics.

Every document gets the statistics of its whole text.  Two fixed limits reject
short and repetitive documents.  The rest are judged by an isolation forest:
random splits isolate odd documents after few steps, so a short mean path marks
an anomaly.  The path length below which a document is dropped is chosen from
rows with a quality label.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import WHITE_SPACE, bounded_sample, stored, text_slices

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS_SCHEMA = "doc_id bigint, " + ", ".join(f"{name} bigint" for name in STATISTICS)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows.

    Repeated lines are those with a word that equal an earlier line; the words of a window found
    twice or more count at each of its places.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated, end = 0, 0
    counts = Counter(windows)
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(end, at)
                end = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def _statistics_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        found = [text_statistics(text) for text in rows.column("text").to_pylist()]
        columns = [pa.array(values, pa.int64()) for values in zip(*found)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *columns], ["doc_id", *STATISTICS])


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row of statistics per row of ``docs`` (doc_id, text); a null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(_statistics_of_batches, STATISTICS_SCHEMA)


def features(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) -> np.ndarray:
    """The ratios that the forest splits on, one row per document; none depends on text length alone."""
    words, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return np.column_stack([word_chars / words, n_symbols / chars, n_dup_lines / words, n_repeat_words / words])


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays of (trees, nodes); node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A leaf has feature -1 and holds in ``values`` its depth plus the mean depth that its rows would add.
    """

    features: np.ndarray
    values: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Grow each tree on ``sample`` of the rows, split at random between the extremes of a random feature."""
        rng = np.random.default_rng(seed)
        depth = max(1, math.ceil(math.log2(max(2, min(sample, len(rows))))))
        split = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int16)
        value = np.zeros(split.shape)
        for tree in range(trees):
            chosen = rng.choice(len(rows), min(sample, len(rows)), replace=False)
            open_nodes = [(0, 0, rows[chosen])]
            while open_nodes:
                node, level, own = open_nodes.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                usable = np.flatnonzero(high > low)
                if level == depth or not len(usable):
                    value[tree, node] = level + mean_path(len(own))
                    continue
                feature = rng.choice(usable)
                cut = rng.uniform(low[feature], high[feature])
                split[tree, node], value[tree, node] = feature, cut
                left = own[:, feature] <= cut
                open_nodes += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
        return IsolationForest(split, value)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short paths mark anomalies."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for split, value in zip(self.features, self.values):
            node = np.zeros(len(rows), np.int64)
            while (inner := split[node] >= 0).any():
                right = rows[index, np.maximum(split[node], 0)] > value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return total / len(self.features)


def mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def rare_anomalies(rows: np.ndarray, good: np.ndarray, share: float = 0.02) -> np.ndarray:
    """The good rows and so many bad ones that these are ``share`` of them.

    Many alike anomalies would hide each other: a forest isolates only what is rare among its rows.
    """
    bad = np.random.default_rng(3).permutation(rows[~good])
    return np.concatenate([rows[good], bad[: math.ceil(share * good.sum())]])


def shortest_kept_path(paths: np.ndarray, good: np.ndarray, keep_good: float) -> float:
    """The cut-off that drops most bad rows per good row lost and keeps at least ``keep_good`` of the good ones.

    Without bad or good rows nothing is dropped.
    """
    if good.all() or not good.any():
        return -math.inf
    cuts = np.unique(np.quantile(paths, np.linspace(0, 1, 513)))
    good_paths, bad_paths = np.sort(paths[good]), np.sort(paths[~good])
    lost = np.searchsorted(good_paths, cuts) / len(good_paths)
    caught = np.searchsorted(bad_paths, cuts) / len(bad_paths)
    gain = np.where(lost <= 1 - keep_good, caught - lost, -1.0)
    best = int(np.argmax(gain))
    return float(cuts[best]) if gain[best] > 0 else -math.inf


def score_quality(
    docs: DataFrame, labels: DataFrame, forest_rows: int = 25_600, label_rows: int = 50_000, keep_good: float = 0.99
) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has (doc_id, quality), quality 1 for good documents.  The forest grows on about ``label_rows``
    labelled documents, which also give its cut-off, or on about ``forest_rows`` of any kind if only one
    quality occurs; both are hash samples, and every other figure covers all rows.

    Returns doc_id, the statistics, ``base_failed`` (under 50 words, or over half of the words in
    repeated windows), ``path_length`` and ``kept``.  Null texts count as empty and fail.  Rows without
    doc_id are judged too but calibrate nothing.  Repeated rows are judged alike.  Without labels of both
    kinds only the fixed limits drop rows.  Other columns of the inputs are ignored.
    """
    stats = stored(document_statistics(docs), "quality-statistics").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    judged = stats.where(~F.col("base_failed"))
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = bounded_sample(judged.join(marked, "doc_id"), label_rows, F.col("doc_id"), seed=2).select(*STATISTICS, "quality").toPandas()
    good = known["quality"].to_numpy() == 1
    if good.any() and not good.all():
        rows = rare_anomalies(features(*(known[name].to_numpy() for name in STATISTICS)), good)
    else:
        pool = bounded_sample(judged, forest_rows, F.col("doc_id"), seed=1).select(*STATISTICS).toPandas()
        if pool.empty:
            return stats.withColumns({"path_length": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
        rows = features(*(pool[name].to_numpy() for name in STATISTICS))
    forest = IsolationForest.fit(rows)
    paths = forest.path_lengths(features(*(known[name].to_numpy() for name in STATISTICS)))
    cutoff = shortest_kept_path(paths, good, keep_good) if len(known) else -math.inf

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lengths = forest.path_lengths(features(*(rows.column(name).to_numpy() for name in STATISTICS)))
            failed = rows.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(lengths), pa.array(~failed & (lengths >= cutoff))],
                [*rows.schema.names, "path_length", "kept"],
            )

    return stats.mapInArrow(judge, f"{STATISTICS_SCHEMA}, base_failed boolean, path_length double, kept boolean")
