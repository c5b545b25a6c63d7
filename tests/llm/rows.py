"""Small document tables with odd rows: nulls, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The extra columns bear names that operators use for their own results.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, ids string, bucket int, copy string, count int"


def documents(spark: SparkSession, rows: list[tuple], parts: int = 3) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*row, *(None,) * (4 - len(row)), None, 0.5, "x", 1, "y", 2) for row in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(parts)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up text of short words with line ends and punctuation."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


ODD_ROWS = [
    (None, None), (None, "a text without a number"), (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "one"), (5, "one"),
    (6, "é 中文字 🙂 \x1c   <|endoftext|> 's  x"), (7, "word " * 30_000), (8, "x" * 100_000), (-9, prose(1, 60)), (10, prose(1, 60)),
]
