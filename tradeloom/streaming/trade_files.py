"""Load and check landed trade files as they arrive, restartable without repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.time import ntz
from tradeloom.plans import ingest
from tradeloom.plans.common import utc_now
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import read_table, scan
from tradeloom.sources.warehouse import Warehouse
from tradeloom.streaming.common import BATCH_ID, read_sink, run_to_end, stream_table


def id_base(wh: Warehouse, out: str, lines: DataFrame, batch_id: int) -> int:
    """Highest id in use before micro-batch ``batch_id``.

    It is kept with the highest id the micro-batch itself may use, so a replay stamps the
    same ids, and the raw table is searched before the first micro-batch only.
    """
    kept = scan(wh.spark, f"{out}/ids", "batch_id bigint, base bigint, top bigint")
    if kept is not None:
        known = kept.agg(F.max(F.when(F.col(BATCH_ID) == batch_id, F.col("base"))), F.max("top")).first()
        if known[0] is not None:
            return known[0]
    base = ingest.highest_id(wh.table("raw_trades")) if kept is None else known[1]
    spans = lines.groupBy("path").agg(F.max("line_no").alias("span"))
    spans.agg(F.coalesce(F.sum("span"), F.lit(0)).alias("span")).select(
        F.lit(batch_id).cast("bigint").alias(BATCH_ID),
        F.lit(base).cast("bigint").alias("base"),
        (F.lit(base) + F.col("span")).cast("bigint").alias("top"),
    ).coalesce(1).write.mode("append").parquet(f"{out}/ids")
    return base


def seen_paths(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """Paths processed by micro-batches before ``batch_id`` (None before the first).

    Only earlier micro-batches count, so a replayed micro-batch sees the same set.
    """
    seen = scan(spark, f"{out}/seen", f"path string, {BATCH_ID} bigint")
    return None if seen is None else seen.where(F.col(BATCH_ID) < batch_id).select("path").distinct()


def stream_trade_files(
    spark: SparkSession, root: str, out: str | None = None, as_of: dt.datetime = ingest.INGEST_AS_OF
) -> DataFrame:
    """Load, check and log every landed file as a stream; returns the loaded rows.

    Each micro-batch holds whole files.  It replaces their batches in the raw
    table, appends five results per batch to the check log and writes its loaded
    rows to a folder of its own.  All of them are keyed by the micro-batch, so a
    replay after a restart repeats nothing.  A batch's volume is compared with the
    batches loaded up to then.  A path seen by an earlier micro-batch is not
    processed again, even if it reappears with changed content.
    """
    out = out or new_run_dir(spark, "trade-files")
    wh = Warehouse(spark, f"{out}/warehouse", snapshot=root)
    expected = read_table(spark, root, "expected_files")

    def process(lines: DataFrame, batch_id: int) -> None:
        work = f"{out}/work/{BATCH_ID}={batch_id}"
        earlier = seen_paths(spark, out, batch_id)
        if earlier is not None:
            lines = lines.join(earlier, "path", "left_anti")
        lines.write.mode("overwrite").parquet(f"{work}/lines.parquet")
        lines = spark.read.parquet(f"{work}/lines.parquet")
        lines.select("path").distinct().write.mode("overwrite").parquet(f"{out}/seen/{BATCH_ID}={batch_id}")
        result = ingest.load_landed(wh, lines, as_of, id_base=id_base(wh, out, lines, batch_id), work=work)
        arrived = expected.join(lines.select("path").distinct(), "path", "left_semi")
        counted = ingest.count_batches(arrived, lines, result.loaded)
        ingest.grade_volume(counted, result.raw, as_of).write.mode("overwrite").parquet(f"{work}/batch_checks.parquet")
        graded = wh.spark.read.parquet(f"{work}/batch_checks.parquet")
        ingest.append_check_log(wh, ingest.check_log_rows(graded, ntz(utc_now())), key=f"trade-files-{batch_id}")
        result.loaded.select(*ingest.LOADED_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/loaded/{BATCH_ID}={batch_id}"
        )

    lines = stream_table(spark, root, "trade_lines")
    run_to_end(lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(process))
    return read_sink(spark, f"{out}/loaded").drop(BATCH_ID)

