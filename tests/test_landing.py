"""Line numbers of files read straight from storage, across several splits."""

from __future__ import annotations

import os
import tempfile

from tests.test_load import LINES, snapshot
from tradeloom.plans import ingest
from tradeloom.schemas import CHECK_RESULTS
from tradeloom.sources.warehouse import Warehouse


def test_files_in_a_folder_are_loaded_and_checked(spark, snapshot):
    """The files lie in folders of their own; one name needs escaping, and one file has carriage returns."""
    folder = tempfile.mkdtemp(prefix="tradeloom-landing-")
    files: dict[str, list[str]] = {}
    for path, _, line in LINES:
        files.setdefault(path.replace("d.csv", "d 1+1 (1).csv"), []).append(line)
    for path, lines in files.items():
        os.makedirs(os.path.join(folder, os.path.dirname(path)), exist_ok=True)
        with open(os.path.join(folder, path), "w", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    spark.createDataFrame([], CHECK_RESULTS).write.parquet(f"{snapshot}/check_results.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tradeloom-wh-"), snapshot=snapshot)
    loaded = ingest.load_landed_files(wh, folder).collect()
    assert sorted((r["source_file"], r["line_no"], r["user_id"]) for r in loaded) == [("a.csv", 1, "u1"), ("a.csv", 2, "u1"), ("d 1+1 (1).csv", 1, "u4")]
    kept = {r["source_file"]: r["count"] for r in wh.table("raw_trades").groupBy("source_file").count().collect()}
    assert kept == {"old.csv": 1, "c.csv": 1, "a.csv": 2, "d 1+1 (1).csv": 1}
    logged = {r["source_file"]: r["count"] for r in wh.table("check_results").groupBy("source_file").count().collect()}
    assert logged == {name: 5 for name in ("a.csv", "b.csv", "c.csv", "d 1+1 (1).csv")}
