"""Stream sources and a replay-safe micro-batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.sources.tables import COMMIT, apply_changes, changed_parts, changes_path, read_table, table_path

BATCH_ID = "batch_id"


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over table ``name`` below ``root``; a micro-batch takes all files that are there.

    The glob matches the table whether it is one Parquet file or a folder.
    """
    location = table_path(root, name)
    schema: StructType = spark.read.parquet(location).schema
    return spark.readStream.schema(schema).parquet(location[:-1] + "[" + location[-1] + "]")


def follow_table(
    spark: SparkSession, root: str, name: str, checkpoint: str, process: Callable[[DataFrame, DataFrame | None, int], None]
) -> None:
    """Process every row of a warehouse table once: those in its first files, and those that jobs have committed since.

    ``process`` gets the new rows of a micro-batch, the batches (``source_file``) whose earlier rows they
    replace, or None, and the micro-batch's id.  The stream reads the commits, so rows of a load that died
    are never seen, and a rewrite that only merges changes brings nothing new.
    """
    schema = read_table(spark, root, name).schema
    location, commits = table_path(root, name), f"{changes_path(root, name)}/commits"
    # A glob may match nothing yet.  Files stay on record for as long as runs may lie apart.
    stream = lambda schema, path: spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{path[:-1]}[{path[-1]}]")
    added = stream(schema, location).select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{COMMIT}>").alias("commit"))
    changed = stream(COMMIT, commits).select(F.lit(None).cast(schema).alias("row"), F.struct("*").alias("commit"))

    def take(batch: DataFrame, batch_id: int) -> None:
        new = sorted(c for c in batch.where("commit IS NOT NULL").select("commit.*").collect() if not c.whole)
        first = batch.where("row IS NOT NULL").select("row.*")
        replacing = [commit for commit in new if commit.replaces]
        replaced = changed_parts(batch.sparkSession, root, name, "replaced", replacing).drop("_load").distinct() if replacing else None
        process(apply_changes(batch.sparkSession, root, name, first, new), replaced, batch_id)

    run_to_end(added.unionAll(changed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(take))


def batch_sink(folder: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``folder/batch_id=<id>``.

    A replayed micro-batch overwrites its own folder, so output is exactly once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df, batch_id) if transform else df
        out.write.mode("overwrite").parquet(f"{folder}/{BATCH_ID}={batch_id}")

    return write


def read_sink(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """All micro-batch outputs of a sink, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last update of every key across micro-batches (update-mode sinks)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_ID).desc())
    return updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH_ID)


def run_to_end(writer) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
