"""Streams over several files, stops and late rows, on rows made up for the tests."""

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from edgeline.streaming.drift_monitor import ENTRY_SCHEMA, drift_alerts, run_drift_monitor

START = datetime(2026, 1, 5, 10)


def land(spark, folder, name, rows, schema):
    """One more file of a table that is a folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def payload(i, minutes, match, status="success", http=200):
    body = json.dumps({"status": status, "data": match})
    return (i, "cricket", "match_info", "{}", START + timedelta(minutes=minutes), http, body)


def test_one_alert_for_each_drifted_hour(spark, tmp_path):
    """An hour that drifts at first has one alert, and none once later entries fit the baseline again."""
    folder, out, state = (str(tmp_path / d) for d in ("in", "out", "state"))
    entry = lambda i, score, hour: (i, 1, 1, None, float(score), None, START + timedelta(hours=hour, minutes=i % 60), None)
    baseline = spark.createDataFrame([(float(v),) for v in range(100)], "total_score double")
    run = lambda: run_drift_monitor(spark, folder, out, state, [0.0, 50.0, 99.0], baseline, "2026-01-01", max_files_per_trigger=1)
    alerts = lambda: sorted(r.details["window_start"] for r in drift_alerts(spark, out).collect())
    for i in range(3):  # both hours are touched by three batches
        land(spark, folder, "user_entries", [entry(10 * i + j, 10, j % 2) for j in range(4)], ENTRY_SCHEMA)
    assert {(r.window_start, r.n, r.drifted) for r in run().collect()} == {(START, 6, True), (START + timedelta(hours=1), 6, True)}
    assert alerts() == ["2026-01-05 10:00:00", "2026-01-05 11:00:00"]
    more = [entry(100 + j, 90, 0) for j in range(6)]
    land(spark, folder, "user_entries", more + more, ENTRY_SCHEMA)  # repeated rows count once
    assert {(r.n, r.drifted) for r in run().collect()} == {(12, False), (6, True)}
    assert alerts() == ["2026-01-05 11:00:00"]
    assert drift_alerts(spark, out).where(F.col("level") != "warning").count() == 0
