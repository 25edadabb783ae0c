"""User jobs: engagement, financials, rule-based risk, entry statistics and risk figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.operators import user as U
from edgeline.operators.anomaly import zscore_flags
from edgeline.sources.tables import table

AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"


def _days_sql(col: str) -> str:
    return f"CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us({col})) / 86400000000.0) AS BIGINT)"


def user_engagement(spark: SparkSession, tables_dir: str, as_of: str = U.DEFAULT_AS_OF) -> DataFrame:
    """Account age, activity rates, recency and dormancy per user as of ``as_of``."""
    out = U.add_engagement(table(spark, tables_dir, "user_profiles"), as_of)
    return out.select(
        "user_id", "account_age_days", "entries_per_day", "contests_per_day", "days_since_active", "is_dormant"
    )


ENGAGEMENT_SQL = f"""
eng AS (
  SELECT *, {_days_sql("join_date")} AS account_age_days, {_days_sql("last_active")} AS days_since_active
  FROM user_profiles
),
eng2 AS (
  SELECT *,
    CAST(total_entries AS DOUBLE) / CASE WHEN account_age_days = 0 THEN 1 ELSE account_age_days END AS entries_per_day,
    CAST(total_contests AS DOUBLE) / CASE WHEN account_age_days = 0 THEN 1 ELSE account_age_days END AS contests_per_day,
    CAST(CASE WHEN days_since_active > 30 THEN 1 ELSE 0 END AS INTEGER) AS is_dormant
  FROM eng
)"""

USER_ENGAGEMENT_SQL = f"""
WITH {ENGAGEMENT_SQL}
SELECT user_id, account_age_days, entries_per_day, contests_per_day, days_since_active, is_dormant FROM eng2
"""


def user_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return on wagers, profit margin, fee ratio and win-rate tier per user."""
    out = U.add_financials(table(spark, tables_dir, "user_profiles"))
    return out.select("user_id", "roi", "profit_margin", "fee_to_wagered_ratio", "win_rate_tier")


FINANCIALS_SQL = """
fin AS (
  SELECT *,
    CASE WHEN total_wagered = 0 THEN NULL ELSE (total_won - total_wagered) / total_wagered END AS roi,
    CASE WHEN total_wagered = 0 THEN NULL ELSE net_profit / total_wagered END AS profit_margin,
    CASE WHEN total_wagered / CASE WHEN total_entries = 0 THEN 1 ELSE total_entries END = 0 THEN NULL
         ELSE avg_entry_fee / (total_wagered / CASE WHEN total_entries = 0 THEN 1 ELSE total_entries END) END
      AS fee_to_wagered_ratio,
    CASE WHEN win_rate > 0 AND win_rate <= 0.3 THEN 'low'
         WHEN win_rate > 0.3 AND win_rate <= 0.45 THEN 'below_avg'
         WHEN win_rate > 0.45 AND win_rate <= 0.55 THEN 'average'
         WHEN win_rate > 0.55 AND win_rate <= 0.7 THEN 'above_avg'
         WHEN win_rate > 0.7 AND win_rate <= 1 THEN 'high' END AS win_rate_tier
  FROM user_profiles
)"""

USER_FINANCIALS_SQL = f"""
WITH {FINANCIALS_SQL}
SELECT user_id, roi, profit_margin, fee_to_wagered_ratio, win_rate_tier FROM fin
"""


def _risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.add_risk_rules(U.add_financials(table(spark, tables_dir, "user_profiles")))


def user_risk_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based risk points and level per user."""
    return _risk(spark, tables_dir).select("user_id", "computed_risk_score", "risk_level")


RISK_SQL = f"""
{FINANCIALS_SQL},
e AS (SELECT user_id, {_days_sql("join_date")} AS age FROM user_profiles),
r AS (
  SELECT f.*, CAST(f.total_entries AS DOUBLE) / CASE WHEN e.age = 0 THEN 1 ELSE e.age END AS epd
  FROM fin f JOIN e USING (user_id)
),
p AS (SELECT quantile_cont(total_wagered, 0.9) AS p90 FROM user_profiles),
s AS (
  SELECT r.*,
    CAST((CASE WHEN win_rate > 0.65 THEN 2 WHEN win_rate > 0.55 THEN 1 ELSE 0 END)
       + (CASE WHEN roi > 0.15 THEN 2 WHEN roi > 0.05 THEN 1 ELSE 0 END)
       + (CASE WHEN total_wagered > p90 THEN 2 ELSE 0 END)
       + (CASE WHEN epd > 10 THEN 1 ELSE 0 END) AS DOUBLE) AS computed_risk_score
  FROM r CROSS JOIN p
),
mx AS (SELECT CASE WHEN max(computed_risk_score) = 0 THEN 1.0 ELSE max(computed_risk_score) END AS m FROM s),
risk AS (
  SELECT s.*, CASE WHEN computed_risk_score <= 0.33 * m THEN 'low'
                   WHEN computed_risk_score <= 0.66 * m THEN 'medium' ELSE 'high' END AS risk_level
  FROM s CROSS JOIN mx
)"""

USER_RISK_RULES_SQL = f"""
WITH {RISK_SQL}
SELECT user_id, computed_risk_score, risk_level FROM risk
"""


def user_entry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user entry statistics joined onto every profile."""
    profiles = table(spark, tables_dir, "user_profiles").select("user_id")
    out = U.join_entry_stats(profiles, table(spark, tables_dir, "user_entries"))
    return out.select(
        "user_id", "avg_score", "score_std", "max_payout", "avg_payout", "entry_count", "score_consistency"
    )


USER_ENTRY_STATS_SQL = """
WITH s AS (
  SELECT user_id, avg(total_score) AS avg_score, stddev_samp(total_score) AS score_std,
    max(payout) AS max_payout, avg(payout) AS avg_payout, count(*) AS entry_count
  FROM (SELECT DISTINCT * FROM user_entries) GROUP BY user_id
)
SELECT p.user_id, avg_score, score_std, max_payout, avg_payout, entry_count,
  CASE WHEN s.user_id IS NULL THEN NULL
       WHEN score_std IS NULL OR avg_score IS NULL OR avg_score = 0 THEN 1.0
       ELSE 1 - score_std / avg_score END AS score_consistency
FROM user_profiles p LEFT JOIN s USING (user_id)
"""


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All user features in order, with entry statistics joined to every profile."""
    return U.user_features(table(spark, tables_dir, "user_profiles"), table(spark, tables_dir, "user_entries"))


def risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, high-risk count and share, mean win rate and mean ROI."""
    risk = _risk(spark, tables_dir)
    return risk.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("risk_level") == "high").alias("high_risk"),
        (F.count_if(F.col("risk_level") == "high") / F.count(F.lit(1))).alias("high_risk_share"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("roi").alias("avg_roi"),
    )


RISK_KPIS_SQL = f"""
WITH {RISK_SQL}
SELECT count(*) AS users, count(*) FILTER (WHERE risk_level = 'high') AS high_risk,
  count(*) FILTER (WHERE risk_level = 'high') / count(*) AS high_risk_share,
  avg(win_rate) AS avg_win_rate, avg(roi) AS avg_roi
FROM risk
"""

ANOMALY_COLUMNS = ["total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won"]


def zscore_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per-user flags for values more than ``threshold`` sample deviations from the column mean."""
    out = zscore_flags(table(spark, tables_dir, "user_profiles"), ANOMALY_COLUMNS, threshold)
    return out.select("user_id", *[f"{c}_anomaly" for c in ANOMALY_COLUMNS], "total_anomaly_flags")


def _zscore_sql() -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ANOMALY_COLUMNS)
    flags = ",\n    ".join(
        f"coalesce(s_{c} > 0 AND abs({c} - m_{c}) / s_{c} > 3, false) AS {c}_anomaly" for c in ANOMALY_COLUMNS
    )
    total = " + ".join(f"CAST({c}_anomaly AS INTEGER)" for c in ANOMALY_COLUMNS)
    return f"""
z AS (
  SELECT user_id, username, win_rate, total_wagered, net_profit,
    {flags}
  FROM user_profiles CROSS JOIN (SELECT {stats} FROM user_profiles)
),
zf AS (SELECT *, CAST({total} AS INTEGER) AS total_anomaly_flags FROM z)"""


ZSCORE_SQL = _zscore_sql()

ZSCORE_ANOMALIES_SQL = f"""
WITH {ZSCORE_SQL}
SELECT user_id, {", ".join(f"{c}_anomaly" for c in ANOMALY_COLUMNS)}, total_anomaly_flags FROM zf
"""


def anomalous_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Users with any z-score flag: their count, and the ``k`` with the smallest ids."""
    profiles = table(spark, tables_dir, "user_profiles")
    flagged = zscore_flags(profiles, ANOMALY_COLUMNS, 3.0).where(F.col("total_anomaly_flags") > 0)
    n = flagged.agg(F.count(F.lit(1)).alias("n_anomalous"))
    first = flagged.orderBy("user_id").limit(k)
    return first.crossJoin(n).select(
        "user_id", "username", "win_rate", "total_wagered", "net_profit", "total_anomaly_flags", "n_anomalous"
    )


ANOMALOUS_USERS_SQL = f"""
WITH {ZSCORE_SQL}
SELECT user_id, username, win_rate, total_wagered, net_profit, total_anomaly_flags,
  (SELECT count(*) FROM zf WHERE total_anomaly_flags > 0) AS n_anomalous
FROM zf WHERE total_anomaly_flags > 0 ORDER BY user_id LIMIT 20
"""
