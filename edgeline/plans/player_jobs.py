"""Player jobs over the box-score log and the player pool.

Each job takes the session and the folder holding the platform tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.columns import safe_div
from edgeline.operators import player as P
from edgeline.sources.tables import table

CLEAN_LINES_SQL = """
lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM player_game_logs)
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY updated_at DESC, stat_id DESC) = 1
)"""


LINE_COLUMNS = ["stat_id", "game_id", "player_id", "game_date", "updated_at", "pts", "ast", "reb", "fantasy_points",
                "salary"]


def clean_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The game log with one line per game and player, clustered by player for the per-player windows."""
    logs = table(spark, tables_dir, "player_game_logs").select(*(columns or LINE_COLUMNS))
    return P.latest_lines(logs, cluster_by="player_id")


def best_value_players(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` best-value players on their latest game, with rolling form and trend."""
    lines = clean_lines(
        spark, tables_dir, ["stat_id", "game_id", "player_id", "game_date", "updated_at", "fantasy_points", "salary"]
    )
    feats = P.add_trend(P.add_rolling_averages(lines, stats=["fantasy_points"], windows=[3, 5]))
    latest = feats.withColumn(
        "_recent",
        F.row_number().over(P.player_window().orderBy(F.desc("game_date"), F.desc("game_id"))),
    ).where(F.col("_recent") == 1)
    valued = latest.withColumn("points_per_dollar", safe_div("fantasy_points", "salary"))
    return (
        valued.where(F.col("points_per_dollar").isNotNull())
        .orderBy(F.desc("points_per_dollar"), F.asc("player_id"))
        .limit(k)
        .select(
            "player_id",
            "game_id",
            "game_date",
            "fantasy_points",
            "salary",
            "points_per_dollar",
            F.col("fantasy_points_rolling_3").alias("fp_rolling_3"),
            F.col("fantasy_points_rolling_5").alias("fp_rolling_5"),
            "trend_3g",
            "trend_5g",
        )
    )


BEST_VALUE_PLAYERS_SQL = f"""
WITH {CLEAN_LINES_SQL},
f AS (
  SELECT player_id, game_id, game_date, fantasy_points, salary,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY game_date, game_id
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fp_rolling_3,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY game_date, game_id
                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fp_rolling_5,
    avg(fantasy_points) OVER (PARTITION BY player_id) AS fp_mean,
    row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC) AS rn
  FROM lines
)
SELECT player_id, game_id, game_date, fantasy_points, salary,
  CASE WHEN salary IS NULL OR salary = 0 THEN NULL ELSE fantasy_points / salary END AS points_per_dollar,
  fp_rolling_3, fp_rolling_5,
  CAST(CASE WHEN fp_rolling_3 > 1.05 * fp_mean THEN 1 WHEN fp_rolling_3 < 0.95 * fp_mean THEN -1 ELSE 0 END AS INTEGER) AS trend_3g,
  CAST(CASE WHEN fp_rolling_5 > 1.05 * fp_mean THEN 1 WHEN fp_rolling_5 < 0.95 * fp_mean THEN -1 ELSE 0 END AS INTEGER) AS trend_5g
FROM f
WHERE rn = 1 AND salary IS NOT NULL AND salary <> 0 AND fantasy_points IS NOT NULL
ORDER BY points_per_dollar DESC, player_id
LIMIT 15
"""


def player_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3, 5 and 10 line averages of points, assists, rebounds and fantasy points."""
    out = P.add_rolling_averages(clean_lines(spark, tables_dir))
    cols = [f"{s}_rolling_{w}" for s in P.ROLLING_STATS for w in P.ROLLING_WINDOWS]
    return out.select("game_id", "player_id", *cols)


def _rolling_sql() -> str:
    parts = []
    for s in P.ROLLING_STATS:
        for w in P.ROLLING_WINDOWS:
            parts.append(
                f"avg({s}) OVER (PARTITION BY player_id ORDER BY game_date, game_id "
                f"ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW) AS {s}_rolling_{w}"
            )
    return f"WITH {CLEAN_LINES_SQL}\nSELECT game_id, player_id,\n  " + ",\n  ".join(parts) + "\nFROM lines"


PLAYER_ROLLING_SQL = _rolling_sql()


def player_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player fantasy-point profile over the cleaned log."""
    return P.consistency(clean_lines(spark, tables_dir))


PLAYER_CONSISTENCY_SQL = f"""
WITH {CLEAN_LINES_SQL},
a AS (
  SELECT player_id, count(fantasy_points) AS games, avg(fantasy_points) AS fp_mean,
    CASE WHEN count(fantasy_points) = 1 THEN 0.0 ELSE stddev_samp(fantasy_points) END AS fp_std,
    quantile_cont(fantasy_points, 0.1) AS floor, quantile_cont(fantasy_points, 0.9) AS ceiling
  FROM lines GROUP BY player_id
)
SELECT player_id, games, fp_mean, fp_std,
  CASE WHEN fp_mean = 0 THEN 1.0 ELSE least(greatest(1 - fp_std / fp_mean, 0.0), 1.0) END AS consistency_score,
  floor, ceiling,
  CASE WHEN fp_mean = 0 THEN NULL ELSE (ceiling - fp_mean) / fp_mean END AS upside_ratio
FROM a
"""


def player_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form trend of every cleaned line."""
    return P.add_trend(clean_lines(spark, tables_dir)).select("game_id", "player_id", "trend_3g", "trend_5g")


PLAYER_TREND_SQL = f"""
WITH {CLEAN_LINES_SQL},
f AS (
  SELECT game_id, player_id,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS r5,
    avg(fantasy_points) OVER (PARTITION BY player_id) AS m
  FROM lines
)
SELECT game_id, player_id,
  CAST(CASE WHEN r3 > 1.05 * m THEN 1 WHEN r3 < 0.95 * m THEN -1 ELSE 0 END AS INTEGER) AS trend_3g,
  CAST(CASE WHEN r5 > 1.05 * m THEN 1 WHEN r5 < 0.95 * m THEN -1 ELSE 0 END AS INTEGER) AS trend_5g
FROM f
"""


def player_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per salary dollar, its pool z-score and the salary tier of every player."""
    out = P.add_value_metrics(table(spark, tables_dir, "players").select("player_id", "fantasy_points", "salary"))
    return out.select("player_id", "points_per_dollar", "value_score", "salary_tier")


PLAYER_VALUE_SQL = """
WITH p AS (
  SELECT player_id, salary,
    CASE WHEN salary IS NULL OR salary = 0 OR fantasy_points IS NULL THEN NULL
         ELSE fantasy_points / salary END AS ppd
  FROM players
),
s AS (SELECT avg(ppd) AS mu, stddev_samp(ppd) AS sd, (SELECT quantile_cont(salary, 0.5) FROM players) AS m FROM p)
SELECT player_id, ppd AS points_per_dollar,
  CASE WHEN sd IS NULL OR sd = 0 OR ppd IS NULL THEN NULL ELSE (ppd - mu) / sd END AS value_score,
  CASE WHEN salary IS NULL OR salary <= 0 THEN NULL
       WHEN salary <= 0.6 * m THEN 'budget' WHEN salary <= m THEN 'mid'
       WHEN salary <= 1.4 * m THEN 'premium' ELSE 'elite' END AS salary_tier
FROM p CROSS JOIN s
"""


def player_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-averaged percentile rank of fantasy points within the position and overall."""
    players = table(spark, tables_dir, "players").select("player_id", "position", "fantasy_points")
    return P.add_ranks(players).select("player_id", "position_rank", "overall_rank")


PLAYER_RANKS_SQL = """
WITH nn AS (
  SELECT player_id,
    rank() OVER (PARTITION BY position ORDER BY fantasy_points) - 1 AS below_p,
    count(*) OVER (PARTITION BY position, fantasy_points) AS eq_p,
    count(*) OVER (PARTITION BY position) AS n_p,
    rank() OVER (ORDER BY fantasy_points) - 1 AS below_a,
    count(*) OVER (PARTITION BY fantasy_points) AS eq_a,
    count(*) OVER () AS n_a
  FROM players WHERE fantasy_points IS NOT NULL
)
SELECT p.player_id,
  (below_p + (eq_p + 1) / 2.0) / n_p AS position_rank,
  (below_a + (eq_a + 1) / 2.0) / n_a AS overall_rank
FROM players p LEFT JOIN nn USING (player_id)
"""


def player_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All player features on the cleaned game log joined to player attributes."""
    return P.player_features(table(spark, tables_dir, "player_game_logs"), table(spark, tables_dir, "players"))


GAME_FEATURES = [
    "game_id", "player_id", "position", *[f"{c}_rolling_{w}" for c in P.ROLLING_STATS for w in P.ROLLING_WINDOWS], "fp_mean", "fp_std",
    "consistency_score", "floor", "ceiling", "upside_ratio", "trend_3g", "trend_5g", "points_per_dollar", "value_score", "salary_tier",
    "position_rank", "overall_rank",
]


def player_game_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features of every box-score line without its raw columns; players without a position have no rank in it."""
    rank = F.when(F.col("position").isNotNull(), F.col("position_rank"))
    return player_features(spark, tables_dir).withColumn("position_rank", rank).select(*GAME_FEATURES)


PLAYER_GAME_FEATURES_SQL = f"""
WITH {CLEAN_LINES_SQL},
v AS (
  SELECT l.game_id, l.player_id, l.salary, l.fantasy_points AS f, position, l.fantasy_points / nullif(l.salary, 0) AS ppd
  FROM lines l LEFT JOIN players p ON p.player_id = l.player_id
),
s AS (SELECT avg(ppd) AS mu, nullif(stddev_samp(ppd), 0) AS sd, quantile_cont(salary, 0.5) AS m FROM v),
k AS (
  SELECT *, (rank() OVER (ORDER BY f) - 1 + (count(*) OVER (PARTITION BY f) + 1) / 2.0) / count(*) OVER () AS overall_rank,
    (rank() OVER (PARTITION BY position ORDER BY f) - 1 + (count(*) OVER (PARTITION BY position, f) + 1) / 2.0)
      / count(*) OVER (PARTITION BY position) AS in_position
  FROM v
),
a AS (
  SELECT game_id, player_id, position, ppd AS points_per_dollar, (ppd - mu) / sd AS value_score, overall_rank,
    CASE WHEN position IS NOT NULL THEN in_position END AS position_rank,
    CASE WHEN salary IS NULL OR salary <= 0 THEN NULL WHEN salary <= 0.6 * m THEN 'budget' WHEN salary <= m THEN 'mid'
         WHEN salary <= 1.4 * m THEN 'premium' ELSE 'elite' END AS salary_tier
  FROM k CROSS JOIN s
)
SELECT {", ".join(GAME_FEATURES)}
FROM a JOIN ({PLAYER_ROLLING_SQL}) r USING (game_id, player_id) JOIN ({PLAYER_TREND_SQL}) t USING (game_id, player_id)
JOIN ({PLAYER_CONSISTENCY_SQL}) c USING (player_id)
"""


def player_season_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages per player and season over the games they played in, with playing time read from its text."""
    stats = ["pts", "ast", "reb", "stl", "blk", "turnover", "fantasy_points"]
    lines = clean_lines(spark, tables_dir, ["stat_id", "game_id", "player_id", "season", "updated_at", "min", *stats])
    time = F.trim("min")
    seconds = F.regexp_extract(time, "^([0-9]+):([0-5][0-9])$", 2).try_cast("double") / 60
    minutes = F.when(time.rlike("^[0-9]+(:[0-5][0-9])?$"), F.substring_index(time, ":", 1).try_cast("double") + F.coalesce(seconds, F.lit(0.0)))
    played = lines.withColumn("minutes", minutes).withColumns({c: F.when(F.col("minutes") > 0, F.col(c)) for c in [*stats, "minutes"]})
    return played.groupBy("player_id", "season").agg(
        F.count("minutes").alias("games"), F.avg("minutes").alias("minutes_avg"), *[F.avg(c).alias(f"{c}_avg") for c in stats],
        F.try_divide(36 * F.sum("fantasy_points"), F.sum("minutes")).alias("fantasy_points_per_36"))


PLAYER_SEASON_AVERAGES_SQL = f"""
WITH {CLEAN_LINES_SQL},
m AS (
  SELECT *, CASE WHEN regexp_full_match(trim("min"), '[0-9]+:[0-5][0-9]')
                   THEN split_part(trim("min"), ':', 1)::DOUBLE + split_part(trim("min"), ':', 2)::DOUBLE / 60
                 WHEN regexp_full_match(trim("min"), '[0-9]+') THEN trim("min")::DOUBLE ELSE 0 END AS minutes
  FROM lines
),
p AS (SELECT * FROM m WHERE minutes > 0),
k AS (SELECT DISTINCT player_id, season FROM lines)
SELECT k.player_id, k.season, count(p.stat_id) AS games, avg(minutes) AS minutes_avg, avg(pts) AS pts_avg, avg(ast) AS ast_avg,
  avg(reb) AS reb_avg, avg(stl) AS stl_avg, avg(blk) AS blk_avg, avg(turnover) AS turnover_avg, avg(fantasy_points) AS fantasy_points_avg,
  36 * sum(fantasy_points) / sum(minutes) AS fantasy_points_per_36
FROM k LEFT JOIN p ON p.player_id = k.player_id AND p.season = k.season GROUP BY 1, 2
"""
