"""The corpus operators applied to the tables of a folder, with their usual parameters.

Each function takes the session and a folder that holds ``documents.parquet`` and, where named, ``labels.parquet``,
``embeddings.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import (
    archives, bpe, exact_dedup, fill_in_middle, language, licenses, mixing, passages, pii, quality, simhash, token_files, whitening,
)
from tradeloom.llm.encoder import default_tokenizer
from tradeloom.sources.tables import read_table

#: Rows that never train the language model but measure it: a third by the checksum of doc_id.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)"


def license_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every line or paragraph of a document that states a licence, and every statement inside a longer one."""
    docs = read_table(spark, root, "documents")
    return licenses.scan_licenses(docs).unionByName(licenses.scan_inner_statements(docs))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its component of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=2)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in token files written for the whole corpus."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), default_tokenizer())
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = language.fit_language_model(docs, usable=F.col("doc_id").isNotNull() & ~F.expr(HELD_OUT))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "accepted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    tokenizer = default_tokenizer()
    encoded = bpe.encode_documents(read_table(spark, root, "documents"), tokenizer)
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of those equal without white space."""
    return exact_dedup.deduplicate(*exact_dedup.in_two_deliveries(read_table(spark, root, "documents")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus resampled so that every source gives the same number of characters, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document, and counts and digest of those with a fixed pattern."""
    docs = read_table(spark, root, "documents")
    found = pii.find_personal_data(docs, pii.fit_span_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*pii.RULES))
    return found.select("doc_id", *map(count, pii.RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, those removed with passages that occurred earlier, and the digest of the rest."""
    kept = passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    scored = quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", *quality.STATISTICS, "base_failed", "kept", "path_length")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading 16 whitened components of every usable embedding, one row per component."""
    embeddings = read_table(spark, root, "embeddings")
    fitted = whitening.fit_whitening(embeddings, components=16)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*(F.lit(float(share)) for share in fitted.explained)).cast("array<double>")
    return whitening.whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Form and digest of each document's fill-in-the-middle example, and the digest of the text restored from it."""
    examples = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(read_table(spark, root, "documents")))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in a web archive tells, found by URL through the capture index."""
    pages = read_table(spark, root, "pages")
    records = archives.read_pages(pages, archives.write_archive(pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
