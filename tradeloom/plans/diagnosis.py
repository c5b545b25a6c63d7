"""Incident diagnosis from the evidence the investigation tools gather.

For every incident (a batch's open issues on one day) the job collects what
an investigator would look at: the day's check results for the batch, the
header's differences from the schema registry, samples of offending rows and
the landed file's profile.  A fixed policy turns the issues into a decision,
and the evidence is summarised into a diagnosis text.  All evidence is joined
per batch; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import base_name
from tradeloom.operators import incidents, repair
from tradeloom.plans.repair import DECISION_CONFIDENCE
from tradeloom.sources import trade_files
from tradeloom.sources.tables import read_table


def diagnose(
    results: DataFrame, raw: DataFrame, registry: DataFrame, lines: DataFrame
) -> DataFrame:
    """One decision and diagnosis per incident, with its evidence as JSON."""
    found = incidents.batch_incidents(results)
    decided = incidents.triage(results).select("check_date", "source_file", "decision")

    day_checks = (
        results.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("check_date"), "source_file")
        .agg(F.array_sort(F.collect_list(F.struct("check_name", "status", "id"))).alias("checks_today"))
    )
    diff = trade_files.schema_diff(lines, registry).groupBy("source_file").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "missing", F.col("column_name")))).alias("missing_columns"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "extra", F.col("column_name")))).alias("extra_columns"),
    )
    samples = (
        repair.sample_bad_rows(raw)
        .groupBy("source_file", "issue")
        .agg(F.count("*").alias("rows"))
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list(F.struct("issue", "rows"))).alias("samples"), F.sum("rows").alias("sampled_rows"))
    )
    profile = lines.groupBy(base_name("path").alias("source_file")).agg(
        F.count_if(F.col("line_no") >= 1).alias("data_rows")
    )
    def by_incident(left: DataFrame, right: DataFrame) -> DataFrame:
        # The price checks have no batch; a NULL batch is one incident key.
        r = right.withColumnRenamed("check_date", "_d").withColumnRenamed("source_file", "_s")
        cond = (left["check_date"] == r["_d"]) & left["source_file"].eqNullSafe(r["_s"])
        return left.join(r, cond, "left").drop("_d", "_s")

    evidence = (
        by_incident(by_incident(found, decided), day_checks)
        .join(diff, "source_file", "left")
        .join(samples, "source_file", "left")
        .join(profile, "source_file", "left")
    )
    issue_names = F.array_join(F.transform("issues", lambda i: F.concat(i["check_name"], F.lit(" ("), i["status"], F.lit(")"))), ", ")
    landed = F.when(
        F.col("data_rows").isNotNull(), F.format_string("The landed file holds %d data rows.", F.col("data_rows"))
    ).otherwise(F.lit("No landed file was found."))
    drift = F.when(
        F.size(F.coalesce("missing_columns", F.array())) + F.size(F.coalesce("extra_columns", F.array())) > 0,
        F.concat(
            F.lit(" Header lacks ["), F.array_join(F.coalesce("missing_columns", F.array()), ", "),
            F.lit("] and adds ["), F.array_join(F.coalesce("extra_columns", F.array()), ", "), F.lit("]."),
        ),
    ).otherwise(F.lit(""))
    sampled = F.when(
        F.col("sampled_rows") > 0, F.format_string(" %d offending rows were sampled.", F.col("sampled_rows"))
    ).otherwise(F.lit(""))
    conf = F.lit(None).cast("double")
    for name, value in DECISION_CONFIDENCE.items():
        conf = F.when(F.col("decision") == name, F.lit(value)).otherwise(conf)
    return evidence.select(
        "check_date",
        "source_file",
        "decision",
        conf.alias("confidence"),
        F.concat(
            F.lit("Open issues: "), issue_names, F.lit(". "), landed, drift, sampled
        ).alias("diagnosis"),
        F.to_json(
            F.struct("checks_today", "missing_columns", "extra_columns", "samples", "data_rows")
        ).alias("evidence"),
    )


def agent_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Diagnose every incident in the check log from the gathered evidence."""
    return diagnose(
        read_table(spark, root, "check_results"),
        read_table(spark, root, "raw_trades"),
        read_table(spark, root, "expected_schemas"),
        read_table(spark, root, "trade_lines"),
    )
