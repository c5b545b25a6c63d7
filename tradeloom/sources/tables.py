"""Warehouse tables as Parquet below one root, with the changes made since.

A table is ``<root>/<name>.parquet``.  Loads never rewrite it.  Each puts its new
rows into a folder of its own below ``<root>/changes/<name>``, lists the batches
that they replace, and commits both with a file of one row.  Readers skip whatever
has no commit, so a load that dies half-way leaves the table as it was.  A commit may
also hold the whole table with all earlier changes merged in; reads then begin there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH = "source_file"
COMMIT = "load bigint, change string, replaces boolean, whole boolean, key string"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def changes_path(root: str, name: str) -> str:
    """Folder of the changes made to table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/changes/{name}"


def scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or None where nothing has been written yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_commits(spark: SparkSession, root: str, name: str) -> list[Row]:
    """The commits of a table, oldest first: one short row per load."""
    commits = scan(spark, f"{changes_path(root, name)}/commits", COMMIT)
    return [] if commits is None else sorted(commits.collect())


def changed_parts(spark: SparkSession, root: str, name: str, kind: str, commits: Sequence[Row], schema: StructType | None = None) -> DataFrame:
    """What the commits wrote as ``kind`` (``rows`` or ``replaced``), with the number of its load as ``_load``."""
    folder = f"{changes_path(root, name)}/{kind}"
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema.fields, StructField("change", StringType())]))
    found = reader.option("basePath", folder).parquet(*(f"{folder}/change={commit.change}" for commit in commits))
    loads = F.create_map(*(F.lit(value) for commit in commits for value in (commit.change, commit.load)))
    return found.withColumn("_load", loads[F.col("change")]).drop("change")


def apply_changes(spark: SparkSession, root: str, name: str, first: DataFrame | None, commits: Sequence[Row]) -> DataFrame | None:
    """The rows of ``first`` and of the commits, less those whose batch a later commit replaced."""
    if not commits:
        return first
    rows = changed_parts(spark, root, name, "rows", commits, None if first is None else first.schema)
    columns = [c for c in rows.columns if c != "_load"]
    if first is not None:
        rows = first.withColumn("_load", F.lit(0).cast("bigint")).unionByName(rows)
    replacing = [commit for commit in commits if commit.replaces]
    if replacing:
        replaced = changed_parts(spark, root, name, "replaced", replacing)
        last = replaced.groupBy(F.col(BATCH).alias("_batch")).agg(F.max("_load").alias("_last"))
        rows = rows.join(last, F.col(BATCH).eqNullSafe(F.col("_batch")), "left").where("_last IS NULL OR _load >= _last")
    return rows.select(*columns)


def read_table(spark: SparkSession, root: str, name: str, snapshot: str | None = None) -> DataFrame:
    """The current rows of a warehouse table; Catalyst prunes columns and pushes filters into the scans.

    With ``snapshot``, the table's first rows are read there and only its changes below ``root``.
    """
    commits = read_commits(spark, root, name)
    merged = max((at for at, commit in enumerate(commits) if commit.whole), default=None)
    if merged is None:
        first = scan(spark, table_path(snapshot or root, name))
    else:
        first = changed_parts(spark, root, name, "rows", commits[merged : merged + 1]).drop("_load")
        commits = commits[merged + 1 :]
    if first is None and not commits:
        raise FileNotFoundError(f"there is no table {name} below {snapshot or root}")
    return apply_changes(spark, root, name, first, commits)
