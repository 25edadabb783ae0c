"""Drift and alert jobs: stake drift, model metric degradation, alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.operators import alerts as A
from edgeline.operators import drift as D
from edgeline.sources.tables import store_path, table

CUTOFF = "2026-01-01 00:00:00"
REPORT_COLUMNS = ["odds", "estimated_probability", "stake"]


def _stake_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    slips = table(spark, tables_dir, "bet_slips")
    return slips.select(D.split_sides(slips, "placed_at", CUTOFF).alias("side"), F.col("stake").cast("double").alias("value"))


def drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of bet stakes, current half-year against the earlier baseline."""
    psi = D.psi_table(_stake_sides(spark, tables_dir), [])
    return psi.select(
        "n_reference", "n_current", "psi", D.psi_status(F.col("psi")).alias("status"),
        (F.col("psi") >= 0.1).alias("drifted"), "out_of_range_share",
    )


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI and KS test per bet-slip column, current half-year against the earlier baseline."""
    return D.drift_report(table(spark, tables_dir, "bet_slips"), REPORT_COLUMNS, "placed_at", CUTOFF)


def drift_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score of every metric record against its previous ten values."""
    hist = table(spark, tables_dir, "metric_history")
    out = D.performance_drift(hist, "value", ["model_name", "metric"], ["evaluated_at", "record_id"])
    return out.select(
        "record_id", "model_name", "metric", "value", "historical_mean", "historical_std", "z_score", "degraded"
    )


DRIFT_PERFORMANCE_SQL = """
WITH h AS (
  SELECT *,
    count(value) OVER w AS k, avg(value) OVER w AS historical_mean, stddev_pop(value) OVER w AS historical_std
  FROM metric_history WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY model_name, metric ORDER BY evaluated_at, record_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
z AS (
  SELECT *, CASE WHEN k = 0 THEN NULL WHEN historical_std = 0 THEN 0.0
                 ELSE (value - historical_mean) / historical_std END AS z_score
  FROM h
)
SELECT record_id, model_name, metric, value,
  CASE WHEN k = 0 THEN NULL ELSE historical_mean END AS historical_mean,
  CASE WHEN k = 0 THEN NULL ELSE historical_std END AS historical_std,
  z_score, coalesce(z_score < -2, false) AS degraded
FROM z
"""


def alerts_raise(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """A warning alert per degraded metric record, appended to the alert table."""
    degraded = drift_performance(spark, tables_dir).where(F.col("degraded"))
    message = F.concat(
        F.lit("Performance degradation in "), F.col("model_name"), F.lit(" "), F.col("metric"),
        F.lit(": z-score "), F.format_number("z_score", 2),
    )
    alerts = A.raise_alerts(
        degraded,
        "warning",
        "performance_monitor",
        message,
        {"model": F.col("model_name"), "metric": F.col("metric"), "value": F.col("value"), "z_score": F.col("z_score")},
        keep=["record_id"],
    )
    path = alerts_path or store_path(spark, "alerts")
    A.append_alerts(alerts, path)
    return alerts


def alerts_filter(spark: SparkSession, tables_dir: str, level: str | None = "warning",
                  unacknowledged_only: bool = True) -> DataFrame:
    """Alerts at a level, optionally only those never acknowledged."""
    return A.filter_alerts(table(spark, tables_dir, "alert_log"), table(spark, tables_dir, "alert_acks"),
                           level, unacknowledged_only)


ALERTS_FILTER_SQL = """
WITH a AS (SELECT alert_id, min(acked_at) AS first_acked_at FROM alert_acks GROUP BY alert_id)
SELECT l.alert_id, lower(trim(l.level)) AS level, source, message, created_at,
  a.alert_id IS NOT NULL AS acknowledged, first_acked_at
FROM alert_log l LEFT JOIN a USING (alert_id)
WHERE lower(trim(l.level)) = 'warning' AND a.alert_id IS NULL
"""


def alerts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of alerts at each of the three levels."""
    return A.summarise_alerts(table(spark, tables_dir, "alert_log"))


ALERTS_SUMMARY_SQL = """
WITH c AS (SELECT lower(trim(level)) AS level, count(*) AS n FROM alert_log GROUP BY 1)
SELECT l.level, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (VALUES ('info'), ('warning'), ('critical')) l(level) LEFT JOIN c USING (level)
"""
