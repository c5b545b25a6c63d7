"""Jobs without a fixed output: diagnosis and the monitoring page, checked by their purpose."""

from __future__ import annotations

import json

from tests.conftest import data_dir
from tradeloom.operators import incidents
from tradeloom.plans import diagnosis


def test_diagnosis_covers_every_incident_with_the_policy_decision(spark):
    root = data_dir("sf0.01")
    results = spark.read.parquet(f"{root}/check_results.parquet")
    got = {(r["check_date"], r["source_file"]): r for r in diagnosis.agent_diagnosis(spark, root).collect()}
    found = {(r["check_date"], r["source_file"]) for r in incidents.batch_incidents(results).collect()}
    assert set(got) == found
    policy = {(r["check_date"], r["source_file"]): r["decision"] for r in incidents.triage(results).collect()}
    for key, r in got.items():
        assert r["decision"] == policy[key]
        assert r["diagnosis"].startswith("Open issues: ") and 0 <= r["confidence"] <= 1
        json.loads(r["evidence"])
