"""Prepare a text corpus for training: from raw documents to a mixed, tokenised set.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the
step before it kept, and the folder of input tables.  All steps but the last return
the columns of the documents.  Repeated and missing doc_ids do no harm: copies are
found and dropped by row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import bpe, exact_dedup, language, mixing, simhash
from tradeloom.llm.common import stored
from tradeloom.llm.encoder import default_tokenizer
from tradeloom.sources.tables import read_table

ROW = "_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language the model rejects: no letters, or like none it has learned."""
    model = language.fit_language_model(docs)
    return language.identify_languages(docs, model).where("accepted").select(*docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``ROW``; doc_ids may repeat or be missing.

    It is made of the row's file and its place there, so every reading gives the same.  Documents that don't come
    straight from files are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents")
    # One short row per file, of the files that the driver has listed for the scan anyway.
    paths = sorted(row[0] for row in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "_file bigint, _path string")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias(ROW))
    return placed.join(F.broadcast(files), "_path").withColumn(ROW, F.shiftleft("_file", 40) + F.col(ROW)).drop("_file", "_path")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of those that are equal without white space: the longest, then that of smallest doc_id."""
    rows = with_row_keys(docs)
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW).alias("doc_id"), "text")
    copies = exact_dedup.deduplicate(*exact_dedup.in_two_deliveries(named)).where(~F.col("kept"))
    return rows.join(copies.select(f"doc_id.{ROW}"), ROW, "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle=3, max_bits=2)
    copies = groups.where("doc_id != component_id")
    return rows.join(copies.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that all sources give the same number of characters, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, token ids and the text decoded from them, for every document of the mix."""
    tokenizer = default_tokenizer()
    return bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("exact-copies", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("mixing", mix_to_targets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
