"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its share of the target over its share of
the corpus.  Every document draws how often it appears from a Poisson
distribution with that mean, by inverting it at a number hashed from the seed and
the document, so a rerun gives the same mix.  A large rate is drawn in parts, since
independent Poisson draws add up to one of their summed rate; the parts of one document
go to different tasks.  The copies are then shuffled globally.  Everything runs in
built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import hash_fraction, stored

#: The largest rate that is drawn at once, and more copies than such a draw can give.
MOST_RATE, MOST_COPIES = 16.0, 128


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, growth: float = 1.0) -> DataFrame:
    """source, n_chars, weight and the mean repetition rate of its documents.

    ``weights`` are relative shares of the mixed characters by source; sources not named get none.  Without
    ``weights`` every source gets the same share.  The mix has about ``growth`` times the corpus's characters.
    A null source is a source of its own, named by the empty string in ``weights``.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.coalesce(F.sum(F.char_length("text").cast("bigint")), F.lit(0)).alias("n_chars")
    )
    if weights is None:
        weight = F.lit(1.0)
    elif weights:
        weight = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for name, w in weights.items() for x in (name, float(w)))), F.col("source")), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    sized = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sized.agg(F.sum("n_chars").alias("all_chars"), F.sum(F.when(F.col("n_chars") > 0, F.col("weight"))).alias("all_weights"))
    chars, share = total.first() or (0, 0)
    rate = F.when(F.col("n_chars") > 0, F.col("weight") / F.lit(share or 1.0) * F.lit(growth * (chars or 0)) / F.col("n_chars"))
    return sized.withColumn("rate", F.coalesce(rate, F.lit(0.0)))


def cumulative_poisson(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, far enough for the remainder to vanish.

    Terms come from their logarithms, so that large rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    begin = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(done: Column, k: Column) -> Column:
        log = done.log + F.ln(rate) - F.ln(k)
        return F.struct(log.alias("log"), F.concat(done.sums, F.array(F.element_at(done.sums, -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), begin, add, lambda done: done.sums)).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, growth: float = 1.0, seed: int = 17) -> DataFrame:
    """The documents of ``docs``, each as often as drawn, in random order.

    Adds ``copy``, which tells the copies of a document apart, and ``shuffle_key``, the random number that
    orders the rows; both replace columns of these names.  Rates are those of ``source_rates``.  Equal rows are drawn alike, since a draw depends on
    doc_id, source and seed only.  Null texts add no characters but are drawn like others of their source.
    Other columns are kept.
    """
    source, sums, parts, part = own = "_mix_source", "_mix_sums", "_mix_parts", "_mix_part"
    n_parts = F.greatest(F.ceil(F.col("rate") / MOST_RATE), F.lit(1))
    rates = source_rates(docs, weights, growth).select(F.col("source").alias(source), n_parts.alias(parts), cumulative_poisson(F.col("rate") / n_parts).alias(sums))
    sized = docs.drop("copy", "shuffle_key").withColumn(source, F.coalesce("source", F.lit(""))).join(stored(rates, "source-rates"), source)
    several = sized.where(F.col(parts) > 1).withColumn(part, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1)))
    drawn = sized.where(F.col(parts) == 1).withColumn(part, F.lit(0).cast("bigint")).unionByName(several.repartition("doc_id", part))
    chance = hash_fraction(F.col("doc_id"), F.col("source"), F.col(part), seed=seed)
    times = F.size(F.filter(sums, lambda limit: limit <= chance))
    before = F.col(part) * MOST_COPIES
    copies = drawn.withColumn("copy", F.explode(F.when(times > 0, F.sequence(before + 1, before + times)))).drop(*own)
    return copies.withColumn("shuffle_key", F.xxhash64(F.lit(seed), "doc_id", "copy")).orderBy("shuffle_key")
