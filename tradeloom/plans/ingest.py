"""Trade ingest: load landed files into raw trades, then check every batch.

The load binds cells by each file's own header, grades every file against the
raw contract (one bad row rejects the whole batch), stamps ids that rise in
file order, persists the stamped rows, quarantines rejected batches and
replaces the accepted batches in the raw table.  The checks then grade each
expected file and append five results per batch to the check log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.numeric import ratio, round_half_even
from tradeloom.functions.text import base_name, strict_timestamp
from tradeloom.functions.time import iso_date, ntz
from tradeloom.operators import checks
from tradeloom.plans.common import details_json, fresh_warehouse, persist, utc_now
from tradeloom.schemas import RAW_TRADES
from tradeloom.sources import trade_files
from tradeloom.sources.landing import read_landed_lines
from tradeloom.sources.tables import read_table
from tradeloom.sources.warehouse import Warehouse, next_ids

# Clock of the daily ingest run.
INGEST_AS_OF = dt.datetime(2024, 6, 12, 6, 0, 0)
LOADED_COLUMNS = [
    "source_file", "line_no", "id", "user_id", "coin", "side", "quantity", "raw_quantity", "trade_time", "ingested_at",
]
CHECK_NAMES = ("daily_row_count", "schema_drift", "duplicate_rows", "quantity_type_error", "volume_anomaly")


@dataclass
class LoadResult:
    loaded: DataFrame  # rows stored for accepted batches (with path and line_no)
    grades: DataFrame  # one row per landed file: data_rows, bad_rows, accepted, reasons
    raw: DataFrame  # the raw trade table after the reload


def highest_id(raw: DataFrame) -> int:
    """The highest id in the raw table (0 when empty); one number to the driver."""
    return int(raw.agg(F.max("id")).first()[0] or 0)


def stage_landed(spark: SparkSession, lines: DataFrame, id_base: int, as_of: dt.datetime, out: str) -> DataFrame:
    """Conform every landed data line, stamp ids above ``id_base``, and persist.

    Persisting fixes the ids, so grading, loading and checking all see the
    same rows even if a task is re-run.
    """
    conformed = trade_files.conform_trade_rows(trade_files.read_trade_files(lines))
    staged = trade_files.with_ids(conformed, trade_files.id_blocks(lines), id_base, as_of)
    staged.write.mode("overwrite").parquet(f"{out}/landed_rows.parquet")
    return spark.read.parquet(f"{out}/landed_rows.parquet")


def load_landed(
    wh: Warehouse,
    lines: DataFrame,
    as_of: dt.datetime = INGEST_AS_OF,
    id_base: int | None = None,
    work: str | None = None,
) -> LoadResult:
    """Load all landed files into ``raw_trades``, replacing each accepted batch.

    Rejected batches keep their earlier rows; their lines go to ``quarantine``
    with the reasons.  ``work`` is the folder for this load's intermediate
    tables (the warehouse root by default).  ``lines`` may have a column
    ``ingested_at`` with the load time of their file, which then replaces ``as_of``.
    """
    spark = wh.spark
    work = work or wh.root
    raw = wh.table("raw_trades")
    staged = stage_landed(spark, lines, highest_id(raw) if id_base is None else id_base, as_of, work)
    grades = trade_files.contract_violations(lines, staged)
    grades.write.mode("overwrite").parquet(f"{work}/batch_grades.parquet")
    grades = spark.read.parquet(f"{work}/batch_grades.parquet")

    accepted = grades.where("accepted").select("path", "source_file")
    rejected = grades.where(~F.col("accepted"))
    staged.join(rejected.select("path", "reasons"), "path").write.mode("overwrite").parquet(
        f"{work}/quarantine.parquet"
    )

    loaded = staged.join(accepted.select("path"), "path", "left_semi").select(
        "path", *[c if c != "trade_time" else strict_timestamp("trade_time").alias("trade_time") for c in LOADED_COLUMNS]
    )
    raw_rows = loaded.select(*RAW_TRADES.fieldNames())
    new_raw = wh.replace_batches("raw_trades", raw_rows, accepted.select("source_file"))
    return LoadResult(loaded=loaded, grades=grades, raw=new_raw)


def count_batches(expected: DataFrame, lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per expected file: rows loaded and the four checks that look at the file alone."""
    stored = loaded.select("path", *checks.BUSINESS_KEY, "raw_quantity")
    dup = stored.groupBy("path", *checks.BUSINESS_KEY).agg(F.count("*").alias("cnt"))
    per_path = dup.groupBy("path").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.count_if(F.col("cnt") > 1).cast("bigint").alias("duplicate_groups"),
        F.sum(F.col("cnt") - 1).cast("bigint").alias("repeated_rows"),
    )
    bad = stored.groupBy("path").agg(F.count_if(checks.unparsed_quantity()).cast("bigint").alias("bad_rows"))
    drift = trade_files.schema_drift(expected, lines)
    base = (
        expected.select("file_name", "path", "logical_date")
        .join(per_path, "path", "left")
        .join(bad, "path", "left")
        .join(drift.withColumnRenamed("status", "_drift"), F.col("file_name") == drift["source_file"], "left")
    )
    rows = F.coalesce("rows", F.lit(0))
    groups = F.coalesce("duplicate_groups", F.lit(0))
    bad_rows = F.coalesce("bad_rows", F.lit(0))
    return base.select(
        F.col("file_name").alias("source_file"),
        iso_date("logical_date").alias("date"),
        rows.cast("bigint").alias("rows"),
        groups.cast("bigint").alias("duplicate_groups"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        bad_rows.cast("bigint").alias("bad_rows"),
        F.col("missing_columns"),
        F.col("unexpected_columns"),
        F.when(rows > 0, "pass").otherwise("fail").alias("daily_row_count"),
        F.col("_drift").alias("schema_drift"),
        checks.duplicate_status(groups, rows).alias("duplicate_rows"),
        F.when(bad_rows > 0, "fail").otherwise("pass").alias("quantity_type_error"),
    )


def count_loads(raw: DataFrame) -> DataFrame:
    """Per batch and load time: its rows, and the highest ``id`` among them."""
    return raw.groupBy("source_file", "ingested_at").agg(F.count("*").alias("rows"), F.max("id").alias("id"))


def compare_volume(counted: DataFrame, total_rows: Column, total_batches: Column) -> DataFrame:
    """Add ``avg`` and ``volume_anomaly``: each batch against the mean rows of the others.

    The totals are those of all batches compared; ``_recent`` has the rows of the batch itself among them, if any.
    """
    peers = total_batches - F.when(F.col("_recent").isNotNull(), 1).otherwise(0)
    avg = F.when(peers > 0, (total_rows - F.coalesce("_recent", F.lit(0))) / peers).cast("double")
    graded = counted.withColumn("avg", avg).withColumn("volume_anomaly", checks.volume_status(F.col("rows"), F.col("avg")))
    return graded.drop("_recent")


def grade_volume(counted: DataFrame, raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Compare each batch with the others of the last 7 days; one total over the raw table gives every mean."""
    recent = raw.where(F.col("ingested_at") >= ntz(as_of - dt.timedelta(days=7))).groupBy(
        F.col("source_file").alias("_recent_batch")
    ).agg(F.count("*").alias("_recent"))
    totals = recent.agg(F.sum("_recent").alias("s"), F.count("*").alias("n")).first()
    total_rows, total_batches = int(totals["s"] or 0), int(totals["n"] or 0)
    own = counted.join(recent, F.col("source_file") == F.col("_recent_batch"), "left").drop("_recent_batch")
    return compare_volume(own, F.lit(total_rows), F.lit(total_batches))


def check_batches(
    expected: DataFrame, lines: DataFrame, result: LoadResult, as_of: dt.datetime = INGEST_AS_OF
) -> DataFrame:
    """The five load checks per expected file, as one wide row per batch."""
    return grade_volume(count_batches(expected, lines, result.loaded), result.raw, as_of)


def tally(wide: DataFrame) -> DataFrame:
    """Statuses of the five checks with counts of failures and warnings."""
    statuses = [F.col(c) for c in CHECK_NAMES]
    return wide.select(
        "source_file",
        *CHECK_NAMES,
        sum((s == "fail").cast("int") for s in statuses).alias("fails"),
        sum((s == "warning").cast("int") for s in statuses).alias("warnings"),
    )


def check_log_rows(wide: DataFrame, write_time: Column) -> DataFrame:
    """Five check-log rows per batch with JSON details, stamped with ``write_time``."""
    avg = F.col("avg")
    has_history = avg.isNotNull() & (avg > 0)
    details = {
        "daily_row_count": details_json(F.col("date"), F.col("rows").alias("rows_loaded")),
        "schema_drift": details_json(F.col("missing_columns"), F.col("unexpected_columns")),
        "duplicate_rows": details_json(
            F.col("duplicate_groups"),
            round_half_even(ratio(F.col("duplicate_groups"), F.greatest("rows", F.lit(1))), 4).alias("ratio"),
        ),
        "quantity_type_error": details_json(F.col("bad_rows")),
        "volume_anomaly": F.when(
            has_history,
            details_json(
                F.col("rows").alias("today"),
                round_half_even(avg, 1).alias("7day_avg"),
                round_half_even(ratio(F.col("rows"), avg), 4).alias("ratio"),
            ),
        ).otherwise(
            details_json(
                F.col("rows").alias("today"),
                F.lit(None).cast("double").alias("7day_avg"),
                F.lit("insufficient history").alias("note"),
            )
        ),
    }
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(name).alias("check_name"), F.col(name).alias("status"), details[name].alias("details"))
            for i, name in enumerate(CHECK_NAMES)
        ]
    )
    return wide.select("source_file", write_time.alias("timestamp"), F.inline(entries)).select(
        "source_file",
        F.lit("raw.trades").alias("table_name"),
        "check_name",
        "status",
        "details",
        "timestamp",
        "_order",
    )


def append_check_log(wh: Warehouse, log_rows: DataFrame, key: str | None = None) -> None:
    """Append check-log rows with fresh ids above the log's current ids, once per ``key`` if one is given.

    ``log_rows`` must come from a written table so the ids are stable.
    """
    log = wh.table("check_results")
    top = log.agg(F.max("id")).first()[0] or 0
    numbered = next_ids(log_rows, int(top))
    wh.append("check_results", numbered.select(*log.columns), key)


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "trade_lines"), read_table(spark, root, "expected_files")


def read_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed data lines with cells bound by each file's own header."""
    lines, _ = _inputs(spark, root)
    return trade_files.read_trade_files(lines).drop("path")


def conform_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header-bound rows mapped onto the raw trade contract."""
    lines, _ = _inputs(spark, root)
    return trade_files.conform_trade_rows(trade_files.read_trade_files(lines)).drop("path")


def trade_contract_violations(spark: SparkSession, root: str, wh: Warehouse | None = None) -> DataFrame:
    """Each landed batch graded against the raw contract; lines of rejected ones go to ``quarantine``."""
    lines = read_table(spark, root, "trade_lines")
    wh = wh or fresh_warehouse(spark, root, "contract")
    conformed = trade_files.conform_trade_rows(trade_files.read_trade_files(lines))
    grades = persist(wh, trade_files.contract_violations(lines, conformed), "batch_grades")
    persist(wh, trade_files.quarantined_lines(conformed, grades), "quarantine")
    return grades.drop("path")


def quarantined_batches(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed batches the raw contract rejects, with the reasons."""
    lines, _ = _inputs(spark, root)
    conformed = trade_files.conform_trade_rows(trade_files.read_trade_files(lines))
    return trade_files.quarantined_lines(conformed, trade_files.contract_violations(lines, conformed))


def stamp_trade_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids rising in file order above every raw id, plus the ingest time."""
    lines, _ = _inputs(spark, root)
    wh = fresh_warehouse(spark, root, "stamp")
    staged = stage_landed(spark, lines, highest_id(wh.table("raw_trades")), INGEST_AS_OF, wh.root)
    return staged.select("source_file", "line_no", "id", "ingested_at")


def load_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file; returns the rows stored for accepted batches."""
    lines, _ = _inputs(spark, root)
    result = load_landed(fresh_warehouse(spark, root, "load"), lines)
    return result.loaded.select(*LOADED_COLUMNS)


def replace_trade_batches(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw trade table after reloading the landed batches."""
    lines, _ = _inputs(spark, root)
    return load_landed(fresh_warehouse(spark, root, "replace"), lines).raw


def run_trade_checks(
    wh: Warehouse, lines: DataFrame, expected: DataFrame,
    as_of: dt.datetime = INGEST_AS_OF, write_time: dt.datetime | None = None,
):
    """Load as of ``as_of``, check and log: returns (load result, wide check rows)."""
    result = load_landed(wh, lines, as_of)
    wide = check_batches(expected, lines, result, as_of)
    wide.write.mode("overwrite").parquet(f"{wh.root}/batch_checks.parquet")
    wide = wh.spark.read.parquet(f"{wh.root}/batch_checks.parquet")
    tally(wide).write.mode("overwrite").parquet(f"{wh.root}/batch_check_totals.parquet")
    append_check_log(wh, check_log_rows(wide, ntz(write_time or utc_now())))
    return result, wide


def check_trade_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed batches, run the five checks and tally each batch.

    Returns the recorded totals (``batch_check_totals`` next to the warehouse).
    """
    lines, expected = _inputs(spark, root)
    wh = fresh_warehouse(spark, root, "checks")
    run_trade_checks(wh, lines, expected)
    return spark.read.parquet(f"{wh.root}/batch_check_totals.parquet")


def trade_check_log(spark: SparkSession, root: str) -> DataFrame:
    """The check-log rows written for every expected file."""
    lines, expected = _inputs(spark, root)
    wh = fresh_warehouse(spark, root, "checklog")
    result = load_landed(wh, lines)
    rows = check_log_rows(check_batches(expected, lines, result), ntz(utc_now()))
    rows.write.mode("overwrite").parquet(f"{wh.root}/new_check_rows.parquet")
    rows = spark.read.parquet(f"{wh.root}/new_check_rows.parquet")
    append_check_log(wh, rows)
    return rows.drop("_order")


def profile_source_files(spark: SparkSession, root: str) -> DataFrame:
    lines, expected = _inputs(spark, root)
    return trade_files.profile_source_files(expected, lines)


def daily_row_count(spark: SparkSession, root: str) -> DataFrame:
    lines, expected = _inputs(spark, root)
    return trade_files.daily_row_count(expected, lines)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    lines, expected = _inputs(spark, root)
    return trade_files.schema_drift(expected, lines)


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    lines, _ = _inputs(spark, root)
    return trade_files.schema_diff(lines, read_table(spark, root, "expected_schemas"))


# Registry rows the loader's own columns need; existing rows win.
REGISTRY_AS_OF = dt.datetime(2024, 6, 12, 6, 0, 0)


def register_schema(wh: Warehouse, entries: list[tuple[str, str, str, bool]], as_of: dt.datetime = REGISTRY_AS_OF) -> DataFrame:
    """Insert-if-absent into the schema registry; returns the whole registry."""
    registry = wh.table("expected_schemas")
    new = wh.spark.createDataFrame(
        entries, "table_name string, column_name string, data_type string, is_nullable boolean"
    ).withColumn("updated_at", ntz(as_of))
    added = trade_files.missing_registry_entries(registry, new).select(*registry.columns)
    path = f"{wh.root}/registry_additions.parquet"
    added.write.mode("overwrite").parquet(path)
    wh.append("expected_schemas", wh.spark.read.parquet(path))
    return wh.table("expected_schemas")


def register_schema_entries(spark: SparkSession, root: str) -> DataFrame:
    """The registry after adding the loader's column entries where absent."""
    from tradeloom.schemas import LOADER_REGISTRY_ENTRIES

    return register_schema(fresh_warehouse(spark, root, "registry"), list(LOADER_REGISTRY_ENTRIES))


def landed_files(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The files that were found, with the date in their name, or that of the load where there is none."""
    name = base_name("path")
    date = F.to_date(F.nullif(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), F.lit("")).try_cast("date"))
    return lines.select("path").distinct().select(name.alias("file_name"), "path", F.coalesce(date, F.lit(as_of.date())).alias("logical_date"))


def load_landed_files(wh: Warehouse, landing: str, as_of: dt.datetime = INGEST_AS_OF) -> DataFrame:
    """Load the trade files found below the folder ``landing`` and log five checks for each; returns the rows stored.

    Accepted files replace their earlier rows.  Rejected ones keep them; ``batch_grades`` and ``quarantine``
    beside the warehouse say why.
    """
    lines = persist(wh, read_landed_lines(wh.spark, landing), "landed_lines")
    result, _ = run_trade_checks(wh, lines, landed_files(lines, as_of), as_of)
    return result.loaded.select(*LOADED_COLUMNS)
