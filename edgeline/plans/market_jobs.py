"""Market and bet jobs: per-row market features, bet evaluation and sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.operators import market as M
from edgeline.sources.tables import fresh_path, table

IMPLIED_SQL = "CASE WHEN {o} > 0 THEN 100.0 / ({o} + 100) ELSE abs({o}) / (abs({o}) + 100.0) END"
PAYOUT_SQL = "CASE WHEN {o} > 0 THEN {o} / 100.0 WHEN {o} = 0 THEN NULL ELSE 100.0 / abs({o}) END"


def market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line movement, implied probability, EV, closing line value and efficiency per market row."""
    out = M.market_features(table(spark, tables_dir, "market_odds"))
    return out.select("market_id", *M.MARKET_FEATURE_COLUMNS)


MARKET_ROWS_SQL = f"""
b AS (
  SELECT *,
    closing_line - opening_line AS lm,
    CASE WHEN opening_line = 0 THEN NULL ELSE (closing_line - opening_line) / abs(opening_line) END AS lmp,
    {IMPLIED_SQL.format(o="closing_odds")} AS ip_raw,
    {IMPLIED_SQL.format(o="opening_odds")} AS oip,
    {PAYOUT_SQL.format(o="closing_odds")} AS pay
  FROM market_odds
),
c AS (SELECT *, CASE WHEN ip_raw IS NULL THEN NULL WHEN ip_raw < 0 THEN 0.0 WHEN ip_raw > 1 THEN 1.0 ELSE ip_raw END AS ip FROM b),
d AS (SELECT *, ip * pay - (1 - ip) AS ev, oip - ip AS clv FROM c),
mf AS (
  SELECT market_id, lm AS line_movement, lmp AS line_movement_pct, CAST(sign(lmp) AS DOUBLE) AS line_moved_direction,
    CAST(CASE WHEN abs(lmp) > 0.05 THEN 1 ELSE 0 END AS INTEGER) AS significant_move,
    ip AS implied_probability, oip AS opening_implied_prob, ev AS expected_value,
    CAST(CASE WHEN ev > 1e-12 THEN 1 ELSE 0 END AS INTEGER) AS ev_positive,
    clv, CASE WHEN oip = 0 THEN NULL ELSE clv / oip END AS clv_pct,
    CAST(CASE WHEN clv > 0 THEN 1 ELSE 0 END AS INTEGER) AS beat_closing_line,
    CAST(CASE WHEN (ip > 0.5) = (result = 1) THEN 1 ELSE 0 END AS INTEGER) AS prediction_correct,
    abs(ip - result) AS calibration_error,
    result
  FROM d
)"""

MARKET_FEATURES_SQL = f"""
WITH {MARKET_ROWS_SQL}
SELECT * EXCLUDE (result) FROM mf
"""


def _valid_slips(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    valid, rejects = M.split_valid_bets(table(spark, tables_dir, "bet_slips"))
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
    return valid


def bet_evaluation(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Evaluate every valid bet slip; invalid slips go to a rejects table with the reason."""
    path = rejects_path or fresh_path(spark, "rejects", "bet_slips")
    valid = _valid_slips(spark, tables_dir, path)
    return M.evaluate_bets(valid).select(
        "bet_id", "implied_probability", "expected_value", "edge", "recommendation", "verdict"
    )


VALID_SLIPS_SQL = f"""
v AS (
  SELECT bet_id, odds, estimated_probability AS p,
    {IMPLIED_SQL.format(o="odds")} AS ip,
    {PAYOUT_SQL.format(o="odds")} AS pay
  FROM bet_slips
  WHERE odds IS NOT NULL AND odds <> 0 AND estimated_probability BETWEEN 0 AND 1
)"""

BET_EVALUATION_SQL = f"""
WITH {VALID_SLIPS_SQL},
e AS (SELECT *, p * pay - (1 - p) AS ev FROM v)
SELECT bet_id, ip AS implied_probability, ev AS expected_value, p - ip AS edge,
  CASE WHEN ev > 0.02 THEN 'Bet' ELSE 'Pass' END AS recommendation,
  CASE WHEN ev > 0.02 THEN 'Bet' WHEN ev > 0 THEN 'Marginal' ELSE 'Pass' END AS verdict
FROM e
"""


def bet_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EV of every valid bet at 50 even probabilities around the bettor's estimate."""
    return M.bet_sensitivity(_valid_slips(spark, tables_dir))


BET_SENSITIVITY_SQL = f"""
WITH {VALID_SLIPS_SQL},
g AS (
  SELECT bet_id, pay, CASE WHEN p - 0.2 > 0.01 THEN p - 0.2 ELSE 0.01 END AS lo,
    CASE WHEN p + 0.2 < 0.99 THEN p + 0.2 ELSE 0.99 END AS hi
  FROM v
),
s AS (SELECT bet_id, pay, CAST(k AS INTEGER) AS step, lo + k * (hi - lo) / 49.0 AS probability FROM g, range(0, 50) t(k))
SELECT bet_id, step, probability, probability * pay - (1 - probability) AS expected_value FROM s
"""


def market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline market figures over all rows."""
    mf = M.market_features(table(spark, tables_dir, "market_odds"))
    scored = F.col("result").isNotNull() & F.col("implied_probability").isNotNull()
    return mf.agg(
        F.count(F.lit(1)).alias("markets"),
        F.avg("ev_positive").alias("ev_positive_share"),
        F.avg("beat_closing_line").alias("beat_closing_share"),
        F.avg("significant_move").alias("significant_move_share"),
        F.avg("calibration_error").alias("avg_calibration_error"),
        F.avg(F.when(scored, F.col("prediction_correct"))).alias("accuracy"),
        F.avg(F.col("result").cast("double")).alias("win_rate"),
    )


MARKET_KPIS_SQL = f"""
WITH {MARKET_ROWS_SQL}
SELECT count(*) AS markets, avg(ev_positive) AS ev_positive_share, avg(beat_closing_line) AS beat_closing_share,
  avg(significant_move) AS significant_move_share, avg(calibration_error) AS avg_calibration_error,
  avg(CASE WHEN result IS NOT NULL AND implied_probability IS NOT NULL THEN prediction_correct END) AS accuracy,
  avg(CAST(result AS DOUBLE)) AS win_rate
FROM mf
"""


def bet_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bet slips that cannot be evaluated, with the reason: missing or zero odds, missing or out-of-range estimate."""
    _, rejects = M.split_valid_bets(table(spark, tables_dir, "bet_slips"))
    return rejects.select("bet_id", "user_id", "market_id", "odds", "estimated_probability", "reason")


BET_REJECTS_SQL = """
SELECT bet_id, user_id, market_id, odds, estimated_probability,
  CASE WHEN odds IS NULL THEN 'odds missing' WHEN odds = 0 THEN 'odds are zero'
       WHEN estimated_probability IS NULL THEN 'probability missing'
       ELSE 'probability outside [0, 1]' END AS reason
FROM bet_slips
WHERE odds IS NULL OR odds = 0 OR estimated_probability IS NULL OR estimated_probability < 0 OR estimated_probability > 1
"""
