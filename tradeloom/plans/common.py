"""Helpers shared by the jobs: run folders, persisted steps, JSON details, the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.session import new_run_dir
from tradeloom.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """A new warehouse below the shared folder that reads ``root`` until it writes."""
    return Warehouse(spark, new_run_dir(spark, label), snapshot=root)


def persist(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Write a step's result next to the warehouse and read it back.

    Later steps then see fixed rows, and the lineage is cut.
    """
    path = f"{wh.root}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def details_json(*fields: Column) -> Column:
    """JSON details of a check result; NULL fields are kept as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def utc_now() -> dt.datetime:
    """The current UTC wall-clock time, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
