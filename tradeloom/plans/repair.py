"""Repair jobs: triage open issues, run the safe fixes, and keep the audit trail.

Fix messages are counted on the raw table as it stood before the run; the
actions are persisted first, then the raw table is rewritten batch by batch,
then audit rows and alert messages are appended.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import iso_date, ntz
from tradeloom.operators import checks, incidents, repair, replies, reports
from tradeloom.plans.common import fresh_warehouse, persist, utc_now
from tradeloom.sources.warehouse import Warehouse, next_ids

TRIGGER = "dq_failure"
# Name under which de-duplicated batches are written before they replace their stored rows.
DEDUPLICATED = "deduplicated_rows"
# Fixed confidence of each policy decision.
DECISION_CONFIDENCE = {"auto_fix": 0.9, "needs_approval": 0.7, "escalate": 0.8}


def remove_batch_duplicates(wh: Warehouse, batches: DataFrame, raw: DataFrame | None = None, work: str = "") -> DataFrame:
    """Rewrite the listed batches of raw trades without their in-batch duplicates.

    ``raw`` are the stored rows of all batches that may be listed, where the caller has them; others are left alone.
    """
    raw = wh.table("raw_trades") if raw is None else raw
    listed = batches.select(checks.BATCH).distinct()
    in_scope = raw.join(listed, raw[checks.BATCH].eqNullSafe(listed[checks.BATCH]), "left_semi")
    kept = persist(wh, repair.deduplicate(in_scope), f"{work}{DEDUPLICATED}")
    return wh.replace_batches("raw_trades", kept, kept)


def policy_actions(decisions: DataFrame, fixes: DataFrame) -> DataFrame:
    """Audit fields of each incident: the fix text for auto_fix, a policy note otherwise."""
    conf = F.lit(None).cast("double")
    for name, value in DECISION_CONFIDENCE.items():
        conf = F.when(F.col("decision") == name, F.lit(value)).otherwise(conf)
    issues = F.array_join("issues", ", ")
    note = (
        F.when(F.col("decision") == "needs_approval", F.concat(F.lit("Awaiting approval for: "), issues))
        .otherwise(F.concat(F.lit("Escalated for manual review: "), issues))
    )
    f = fixes.withColumnRenamed("check_date", "_d").withColumnRenamed(checks.BATCH, "_s")
    cond = (decisions["check_date"] == f["_d"]) & decisions[checks.BATCH].eqNullSafe(f["_s"])
    joined = decisions.join(f, cond, "left").drop("_d", "_s")
    return joined.select(
        "check_date",
        checks.BATCH,
        "decision",
        F.when(F.col("decision") == "auto_fix", F.col("action_taken")).otherwise(note).alias("action_taken"),
        conf.cast("decimal(5,4)").alias("confidence_score"),
        F.concat(F.lit("Open issues on "), iso_date("check_date"), F.lit(": "), issues).alias("diagnosis"),
        F.lit(TRIGGER).alias("trigger_type"),
        F.lit(None).cast("string").alias("human_feedback"),
    )


def record_actions(wh: Warehouse, actions: DataFrame, write_time: dt.datetime | Column) -> DataFrame:
    """Append one audit row per action and one alert message per audit row.

    ``actions`` must come from a written table so the new ids are stable.  ``write_time`` may depend on the action.
    """
    log = wh.table("agent_actions")
    top = log.agg(F.max("id")).first()[0] or 0
    audit = next_ids(actions, int(top)).withColumn("timestamp", write_time if isinstance(write_time, Column) else ntz(write_time))
    audit = persist(wh, audit.select(*log.columns), "new_actions")
    wh.append("agent_actions", audit)
    wh.append("alert_outbox", reports.alert_outbox(audit))
    return audit


def triage_and_fix(
    wh: Warehouse, results: DataFrame, write_time: dt.datetime | Column | None = None, work: str = "", raw: DataFrame | None = None
) -> DataFrame:
    """Triage every day and batch, fix auto_fix batches, and record each incident.

    ``work`` begins the names of the steps written on the way, for runs that share a warehouse.  ``raw`` are the
    stored rows of the batches in ``results``, where the caller has them; else the whole trade table is searched.
    """
    raw = wh.table("raw_trades") if raw is None else raw
    decisions = incidents.triage(results).where(F.col("decision") != incidents.NO_ACTION)
    decisions = persist(wh, decisions, f"{work}decisions")
    fixes = repair.apply_auto_fixes(decisions, raw)
    actions = persist(wh, policy_actions(decisions, fixes), f"{work}incident_actions")
    dup_batches = decisions.where(
        (F.col("decision") == "auto_fix") & F.array_contains("issues", "duplicate_rows")
    ).select(checks.BATCH)
    if not dup_batches.isEmpty():
        remove_batch_duplicates(wh, dup_batches, raw, work)
    record_actions(wh, actions, utc_now() if write_time is None else write_time)
    return actions


def apply_auto_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Run the safe fixes of every auto_fix incident; returns what was done."""
    wh = fresh_warehouse(spark, root, "autofix")
    decisions = incidents.triage(wh.table("check_results")).where(F.col("decision") == "auto_fix")
    decisions = persist(wh, decisions, "decisions")
    fixes = persist(wh, repair.apply_auto_fixes(decisions, wh.table("raw_trades")), "fixes")
    remove_batch_duplicates(
        wh, decisions.where(F.array_contains("issues", "duplicate_rows")).select(checks.BATCH)
    )
    return fixes


def repair_batches(spark: SparkSession, root: str) -> DataFrame:
    """Daily repair over all days: one audit row and one alert per incident."""
    wh = fresh_warehouse(spark, root, "repair")
    actions = triage_and_fix(wh, wh.table("check_results"))
    return actions.select(
        "check_date", checks.BATCH, "decision", "action_taken", "confidence_score", "trigger_type", "human_feedback"
    )


def reply_actions(parsed: DataFrame, replies_df: DataFrame, results: DataFrame, raw: DataFrame) -> DataFrame:
    """Audit fields of each parsed reply, with fix messages for auto_fix replies."""
    open_names = (
        results.where(incidents.is_open())
        .groupBy(checks.BATCH)
        .agg(
            F.max((F.col("check_name") == "duplicate_rows").cast("int")).alias("_dup"),
            F.max((F.col("check_name") == "schema_drift").cast("int")).alias("_drift"),
        )
    )
    named = parsed.join(replies_df.select("reply_id", checks.BATCH), "reply_id")
    open_names = open_names.withColumnRenamed(checks.BATCH, "_open_batch")
    named = named.join(open_names, F.col(checks.BATCH).eqNullSafe(F.col("_open_batch")), "left")
    base = repair.with_fix_counts(named, raw)
    dup_open = F.coalesce(F.col("_dup"), F.lit(0)) == 1
    drift_open = F.coalesce(F.col("_drift"), F.lit(0)) == 1
    fix_text = F.concat_ws(
        " | ",
        F.when(dup_open, repair.removed_message(F.col("removed"), F.col(checks.BATCH))),
        F.when(drift_open, repair.alias_message(F.col("ok_rows"), F.col("null_rows"), F.col(checks.BATCH))),
    )
    fixing = (F.col("decision") == "auto_fix") & (dup_open | drift_open)
    return base.select(
        "reply_id",
        checks.BATCH,
        "decision",
        F.col("confidence").try_cast("decimal(5,4)").alias("confidence_score"),
        "diagnosis",
        F.when(fixing, fix_text).otherwise(F.col("action")).alias("action_taken"),
        F.lit(TRIGGER).alias("trigger_type"),
        F.lit(None).cast("string").alias("human_feedback"),
        (fixing & dup_open).alias("_dedup"),
    )


def record_reply_decisions(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Turn every agent reply into an audit row, running safe fixes for auto_fix."""
    wh = wh or fresh_warehouse(spark, root, "replies")
    replies_df = wh.table("agent_replies")
    actions = reply_actions(
        replies.parse_replies(replies_df), replies_df, wh.table("check_results"), wh.table("raw_trades")
    )
    actions = persist(wh, actions, "reply_actions")
    remove_batch_duplicates(wh, actions.where("_dedup").select(checks.BATCH))
    record_actions(wh, actions.drop("_dedup"), utc_now())
    return actions.drop("_dedup")


def parse_agent_replies(spark: SparkSession, root: str) -> DataFrame:
    """Decision, confidence, diagnosis and action of every agent reply."""
    from tradeloom.sources.tables import read_table

    return replies.parse_replies(read_table(spark, root, "agent_replies"))


def raw_batch_results(raw: DataFrame, write_time: dt.datetime) -> DataFrame:
    """Check-log rows of the checks that read only the raw table, per batch."""
    dup = checks.duplicate_rows(raw).select(
        checks.BATCH,
        F.lit("duplicate_rows").alias("check_name"),
        "status",
        F.to_json(F.struct("duplicate_groups", "ratio")).alias("details"),
    )
    qty = checks.quantity_type_error(raw).select(
        checks.BATCH, F.lit("quantity_type_error").alias("check_name"), "status", F.to_json(F.struct("bad_rows")).alias("details")
    )
    vol = checks.volume_anomaly(raw).select(
        checks.BATCH,
        F.lit("volume_anomaly").alias("check_name"),
        "status",
        F.to_json(F.struct("today", F.col("avg_7day").alias("7day_avg"), "ratio", "note"), {"ignoreNullFields": "false"}).alias("details"),
    )
    return dup.unionByName(qty).unionByName(vol).select(
        F.lit("raw.trades").alias("table_name"), "*", ntz(write_time).alias("timestamp")
    )


def heal_until_stable(spark: SparkSession, root: str) -> DataFrame:
    """Check, triage and fix the raw batches, round after round, until nothing changes.

    Each round grades every batch from the current raw table, logs the results,
    triages them and removes in-batch duplicates from auto_fix batches.  The
    loop stops at the first round that removes nothing; de-duplication is
    idempotent, so that is normally the second round.  Returns one row per
    round and batch with an open issue: its decision and the rows removed.
    """
    wh = fresh_warehouse(spark, root, "heal")
    summaries = []
    for round_no in itertools.count(1):
        raw = wh.table("raw_trades")
        now = utc_now()
        results = persist(wh, raw_batch_results(raw, now), f"round_{round_no}_results")
        log = wh.table("check_results")
        top = log.agg(F.max("id")).first()[0] or 0
        wh.append("check_results", next_ids(results, int(top)).select(*log.columns))
        decisions = incidents.triage(results.withColumn("id", F.lit(0).cast("bigint"))).where(
            F.col("decision") != incidents.NO_ACTION
        )
        summary = repair.with_fix_counts(decisions, raw).select(
            F.lit(round_no).alias("round"),
            checks.BATCH,
            "issues",
            "decision",
            F.when(
                (F.col("decision") == "auto_fix") & F.array_contains("issues", "duplicate_rows"),
                F.col("removed"),
            ).otherwise(F.lit(0)).cast("bigint").alias("removed"),
        )
        summary = persist(wh, summary, f"round_{round_no}_summary")
        summaries.append(summary)
        to_fix = summary.where(F.col("removed") > 0)
        if to_fix.limit(1).count() == 0:
            break
        remove_batch_duplicates(wh, to_fix.select(checks.BATCH))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
