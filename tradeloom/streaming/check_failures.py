"""Daily failure counts per check, kept current as check results stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import day_of
from tradeloom.session import new_run_dir
from tradeloom.streaming.common import BATCH_ID, follow_table, read_sink


def failure_counts(results: DataFrame) -> DataFrame:
    """Number of ``fail`` results per (day, check)."""
    failed = (F.col("status") == "fail") & F.col("timestamp").isNotNull() & F.col("check_name").isNotNull()
    return results.where(failed).groupBy(day_of("timestamp").alias("check_date"), "check_name").agg(F.count("*").alias("failures"))


def stream_check_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count the failures of the check log as a stream; returns the counts so far.

    The log only grows, so each micro-batch adds its own counts, in a folder that a replay overwrites.
    """
    out = out or new_run_dir(spark, "check-failures")

    def count(results: DataFrame, _replaced: DataFrame | None, batch_id: int) -> None:
        failure_counts(results).write.mode("overwrite").parquet(f"{out}/counts/{BATCH_ID}={batch_id}")

    follow_table(spark, root, "check_results", f"{out}/checkpoint", count)
    counts = read_sink(spark, f"{out}/counts")
    return counts.groupBy("check_date", "check_name").agg(F.sum("failures").alias("failures"))
