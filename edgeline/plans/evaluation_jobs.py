"""Evaluation jobs: how well season averages and market prices predict outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.columns import implied_probability
from edgeline.operators import evaluation as E
from edgeline.operators.player import latest_lines
from edgeline.sources.tables import table


def eval_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-average fantasy points as a predictor of per-game fantasy points."""
    logs = table(spark, tables_dir, "player_game_logs").select("stat_id", "game_id", "player_id", "updated_at",
                                                                "fantasy_points")
    lines = latest_lines(logs).select("player_id", "fantasy_points")
    avg = table(spark, tables_dir, "players").select("player_id", F.col("fantasy_points").alias("season_avg"))
    pairs = lines.join(avg, "player_id").where(F.col("season_avg").isNotNull())
    return E.regression_metrics(pairs, "fantasy_points", "season_avg")


EVAL_REGRESSION_SQL = """
WITH lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM player_game_logs)
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY updated_at DESC, stat_id DESC) = 1
),
p AS (
  SELECT l.fantasy_points AS y, p.fantasy_points AS f FROM lines l JOIN players p USING (player_id)
  WHERE p.fantasy_points IS NOT NULL AND l.fantasy_points IS NOT NULL
)
SELECT count(*) AS n, sqrt(avg((y - f) * (y - f))) AS rmse, avg(abs(y - f)) AS mae,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - f) * (y - f)) / (var_pop(y) * count(*)) END AS r2,
  100.0 * avg(CASE WHEN y <> 0 THEN abs(y - f) / abs(y) END) AS mape
FROM p
"""


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = table(spark, tables_dir, "market_odds").where(F.col("result").isNotNull() & F.col("closing_odds").isNotNull())
    return m.select("sport", "result", implied_probability("closing_odds").alias("score"))


PRICED_SQL = """
pr AS (
  SELECT sport, result,
    CASE WHEN closing_odds > 0 THEN 100.0 / (closing_odds + 100) ELSE abs(closing_odds) / (abs(closing_odds) + 100.0) END AS score
  FROM market_odds WHERE result IS NOT NULL AND closing_odds IS NOT NULL
)"""


def eval_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of closing implied probability per sport and over all sports."""
    priced = _priced(spark, tables_dir)
    per = E.roc_auc(priced, "result", "score", by=["sport"])
    overall = E.roc_auc(priced.withColumn("sport", F.lit("ALL")), "result", "score", by=["sport"])
    return per.unionByName(overall)


EVAL_ROC_AUC_SQL = f"""
WITH {PRICED_SQL},
g AS (SELECT sport, result, score FROM pr UNION ALL SELECT 'ALL', result, score FROM pr),
c AS (
  SELECT sport, count(*) FILTER (WHERE result = 1) AS positives, count(*) FILTER (WHERE result <> 1) AS negatives
  FROM g GROUP BY sport
),
w AS (
  SELECT a.sport, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM g a JOIN g b ON a.sport = b.sport AND a.result = 1 AND b.result <> 1 GROUP BY a.sport
)
SELECT c.sport, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM c LEFT JOIN w USING (sport)
"""


def eval_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve points of closing implied probability, collinear interior points dropped."""
    return E.roc_curve(_priced(spark, tables_dir), "result", "score")


EVAL_ROC_CURVE_SQL = f"""
WITH {PRICED_SQL},
d AS (SELECT score, count(*) FILTER (WHERE result = 1) AS pos, count(*) FILTER (WHERE result <> 1) AS neg FROM pr GROUP BY score),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM d),
c AS (
  SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM d
),
l AS (
  SELECT *, lag(tp) OVER (ORDER BY score DESC) AS ptp, lag(fp) OVER (ORDER BY score DESC) AS pfp,
    lead(tp) OVER (ORDER BY score DESC) AS ntp, lead(fp) OVER (ORDER BY score DESC) AS nfp
  FROM c
),
k AS (
  SELECT * FROM l WHERE NOT (ptp IS NOT NULL AND ntp IS NOT NULL AND fp - pfp = nfp - fp AND tp - ptp = ntp - tp)
)
SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score,
  CASE WHEN N = 0 THEN NULL ELSE fp / N END, CASE WHEN P = 0 THEN NULL ELSE tp / P END
FROM k CROSS JOIN t
"""


def eval_probabilistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss and Brier score of closing implied probabilities."""
    return E.probabilistic_scores(_priced(spark, tables_dir), "result", "score")


EVAL_PROBABILISTIC_SQL = f"""
WITH {PRICED_SQL},
q AS (SELECT result AS y, score AS p, CASE WHEN score < 1e-15 THEN 1e-15 WHEN score > 1 - 1e-15 THEN 1 - 1e-15 ELSE score END AS q FROM pr)
SELECT count(*) AS n, -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS log_loss, avg((p - y) * (p - y)) AS brier_score FROM q
"""


def eval_profit_curve(spark: SparkSession, tables_dir: str, n_thresholds: int = 100) -> DataFrame:
    """Mean profit per market when betting where the implied probability reaches each threshold."""
    return E.profit_curve(_priced(spark, tables_dir), "result", "score", n_thresholds)


EVAL_PROFIT_CURVE_SQL = f"""
WITH {PRICED_SQL},
t AS (SELECT CAST(i AS INTEGER) AS step, i / 99.0 AS threshold FROM range(0, 100) r(i))
SELECT step, threshold,
  (1.0 * count(*) FILTER (WHERE score < threshold AND result <> 1)
   - count(*) FILTER (WHERE score >= threshold AND result <> 1)
   - count(*) FILTER (WHERE score < threshold AND result = 1)
   + 0.0 * count(*) FILTER (WHERE score >= threshold AND result = 1)) / count(*) AS profit
FROM t CROSS JOIN pr GROUP BY step, threshold
"""
