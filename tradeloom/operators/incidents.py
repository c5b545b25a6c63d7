"""Check-log operators: open issues, incidents and the triage policy.

A check result is open when its status is exactly ``fail`` or ``warning``.
Check dates are the calendar date of the result's timestamp; results without a
timestamp belong to no day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.json_text import parse_whole_json
from tradeloom.functions.time import day_of

OPEN_STATUSES = ("fail", "warning")

# Decisions by severity; the most severe decision of a batch's issues wins.
NO_ACTION, AUTO_FIX, NEEDS_APPROVAL, ESCALATE = "no_action", "auto_fix", "needs_approval", "escalate"
SEVERITY = (NO_ACTION, AUTO_FIX, NEEDS_APPROVAL, ESCALATE)

# Drift that the loader's alias already covers: the file said uid for user_id.
ALIAS_MISSING = ["user_id"]
ALIAS_UNEXPECTED = ["uid"]

_DRIFT_DETAILS = "struct<missing_columns: array<string>, unexpected_columns: array<string>>"


def is_open(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s.isin(*OPEN_STATUSES)


def _triage_order() -> list[Column]:
    """Failures first, then newest first, then highest id."""
    return [
        F.when(F.col("status") == "fail", 0).otherwise(1),
        F.col("timestamp").desc(),
        F.col("id").desc(),
    ]


def open_issues(results: DataFrame) -> DataFrame:
    """Each day's fail and warning results in triage order, numbered per day."""
    dated = results.where(is_open() & F.col("timestamp").isNotNull()).withColumn(
        "check_date", day_of("timestamp")
    )
    w = Window.partitionBy("check_date").orderBy(*_triage_order())
    return dated.withColumn("position", F.row_number().over(w))


def checks_for_date(results: DataFrame, date: dt.date | str) -> DataFrame:
    """All results of one day, newest first, numbered from 1."""
    day = F.lit(date).cast("date") if isinstance(date, str) else F.lit(date)
    dated = results.where(day_of("timestamp") == day).withColumn("_d", day_of("timestamp"))
    w = Window.partitionBy("_d").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return dated.withColumn("position", F.row_number().over(w)).drop("_d")


def batch_incidents(results: DataFrame) -> DataFrame:
    """One row per (day, batch) with open issues, the issues nested in triage order."""
    opened = results.where(is_open() & F.col("timestamp").isNotNull()).withColumn(
        "check_date", day_of("timestamp")
    )
    item = F.struct(
        F.when(F.col("status") == "fail", 0).otherwise(1).alias("k0"),
        F.col("timestamp").alias("ts"),
        F.col("id").alias("id_"),
        F.struct("id", "check_name", "status", "details", "timestamp").alias("issue"),
    )
    grouped = opened.groupBy("check_date", "source_file").agg(
        F.collect_list(item).alias("_items"),
        F.count_if(F.col("status") == "fail").alias("n_fail"),
        F.count_if(F.col("status") == "warning").alias("n_warning"),
    )
    ordered = F.array_sort(
        "_items",
        lambda a, b: F.when(a["k0"] != b["k0"], a["k0"] - b["k0"])
        .when(a["ts"] > b["ts"], -1)
        .when(a["ts"] < b["ts"], 1)
        .when(a["id_"] > b["id_"], -1)
        .when(a["id_"] < b["id_"], 1)
        .otherwise(0),
    )
    return grouped.select(
        "check_date",
        "source_file",
        F.transform(ordered, lambda x: x["issue"]).alias("issues"),
        F.col("n_fail").cast("bigint"),
        F.col("n_warning").cast("bigint"),
    )


def latest_check_status(results: DataFrame) -> DataFrame:
    """The latest logged result per (batch, check); NULL timestamps rank lowest."""
    rank_key = F.struct(
        F.col("timestamp").isNotNull().alias("has_ts"), F.col("timestamp").alias("ts"), F.col("id").alias("id_")
    )
    pick = F.max_by(F.struct("id", "status", "details", "timestamp"), rank_key)
    return (
        results.where(F.col("check_name").isNotNull())
        .groupBy("source_file", "check_name")
        .agg(pick.alias("_r"), F.count("*").alias("runs"))
        .select("source_file", "check_name", "_r.id", "_r.status", "_r.details", "_r.timestamp", "runs")
    )


def alias_covered_drift(details: Column) -> Column:
    """True when drift details say exactly: user_id missing, uid unexpected."""
    parsed = F.from_json(details, _DRIFT_DETAILS)
    covered = (parsed["missing_columns"] == F.array(*[F.lit(x) for x in ALIAS_MISSING])) & (
        parsed["unexpected_columns"] == F.array(*[F.lit(x) for x in ALIAS_UNEXPECTED])
    )
    return F.coalesce(covered & parse_whole_json(details).isNotNull(), F.lit(False))


def issue_severity(check_name: Column, details: Column) -> Column:
    """Severity index (see SEVERITY) of one open result under the repair policy."""
    return (
        F.when(check_name == "duplicate_rows", 1)
        .when(check_name == "schema_drift", F.when(alias_covered_drift(details), 1).otherwise(2))
        .otherwise(3)
    )


def decision_of(severity: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITY]), severity.cast("int") + 1)


def triage(results: DataFrame) -> DataFrame:
    """One decision per (check_date, source_file) from its open issues.

    duplicate_rows is auto-fixable; schema_drift is auto-fixable only when the
    uid alias explains it, else it needs approval; anything else escalates.
    The most severe wins, and a group without open issues needs no action.
    """
    dated = results.where(F.col("timestamp").isNotNull()).withColumn("check_date", day_of("timestamp"))
    opened = is_open() & F.col("check_name").isNotNull()
    sev = F.when(opened, issue_severity(F.col("check_name"), F.col("details")))
    grouped = dated.groupBy("check_date", "source_file").agg(
        F.array_sort(F.collect_set(F.when(opened, F.col("check_name")))).alias("issues"),
        F.coalesce(F.max(sev), F.lit(0)).alias("_sev"),
    )
    return grouped.select("check_date", "source_file", "issues", decision_of(F.col("_sev")).alias("decision"))


OPEN_ISSUES_SQL = """
SELECT *, CAST(timestamp AS DATE) AS check_date,
  CAST(row_number() OVER (PARTITION BY CAST(timestamp AS DATE)
       ORDER BY CASE WHEN status = 'fail' THEN 0 ELSE 1 END, timestamp DESC, id DESC) AS INTEGER) AS position
FROM check_results WHERE status IN ('fail', 'warning') AND timestamp IS NOT NULL
"""

CHECKS_FOR_DATE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS position
FROM check_results WHERE CAST(timestamp AS DATE) = DATE '2024-04-15'
"""

LATEST_CHECK_STATUS_SQL = """
SELECT source_file, check_name, id, status, details, timestamp, runs FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, check_name
                               ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY source_file, check_name) AS runs
  FROM check_results WHERE check_name IS NOT NULL)
WHERE rn = 1
"""

TRIAGE_BATCHES_SQL = """
WITH r AS (SELECT *, CAST(timestamp AS DATE) AS check_date,
             status IN ('fail', 'warning') AND check_name IS NOT NULL AS is_open,
             CASE WHEN check_name = 'duplicate_rows' THEN 1
                  WHEN check_name = 'schema_drift' THEN
                    CASE WHEN coalesce(TRY_CAST(json_extract(TRY_CAST(details AS JSON), '$.missing_columns') AS VARCHAR[]) = ['user_id']
                              AND TRY_CAST(json_extract(TRY_CAST(details AS JSON), '$.unexpected_columns') AS VARCHAR[]) = ['uid'], false)
                         THEN 1 ELSE 2 END
                  ELSE 3 END AS sev
           FROM check_results WHERE timestamp IS NOT NULL)
SELECT check_date, source_file,
       coalesce(list_sort(list(DISTINCT check_name) FILTER (WHERE is_open)), []) AS issues,
       ['no_action', 'auto_fix', 'needs_approval', 'escalate'][coalesce(max(sev) FILTER (WHERE is_open), 0) + 1] AS decision
FROM r GROUP BY check_date, source_file
"""

BATCH_INCIDENTS_SQL = """
SELECT CAST(timestamp AS DATE) AS check_date, source_file,
       list({'id': id, 'check_name': check_name, 'status': status, 'details': details, 'timestamp': timestamp}
            ORDER BY CASE WHEN status = 'fail' THEN 0 ELSE 1 END, timestamp DESC, id DESC) AS issues,
       count(*) FILTER (WHERE status = 'fail') AS n_fail,
       count(*) FILTER (WHERE status = 'warning') AS n_warning
FROM check_results WHERE status IN ('fail', 'warning') AND timestamp IS NOT NULL
GROUP BY ALL
"""
