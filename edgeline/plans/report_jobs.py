"""Report jobs behind the dashboards, returned as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.columns import safe_div
from edgeline.operators import reports as R
from edgeline.sources.tables import table

DOMAIN_TABLES = ["players", "contests", "user_entries", "market_odds", "user_profiles"]


def top_players(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` players with the most fantasy points, ties by smaller id."""
    players = table(spark, tables_dir, "players").where(F.col("fantasy_points").isNotNull())
    out = R.top_k(players, [F.desc("fantasy_points"), F.asc("player_id")], k)
    return out.select("rank", "player_id", "name", "team", "position", "fantasy_points")


TOP_PLAYERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fantasy_points DESC, player_id) AS INTEGER) AS rank,
  player_id, name, team, position, fantasy_points
FROM players WHERE fantasy_points IS NOT NULL
ORDER BY fantasy_points DESC, player_id LIMIT 30
"""


def top_value_players(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` players with the highest fantasy points per salary dollar."""
    players = table(spark, tables_dir, "players").withColumn(
        "points_per_dollar", safe_div("fantasy_points", "salary")
    )
    valued = players.where(F.col("points_per_dollar").isNotNull())
    out = R.top_k(valued, [F.desc("points_per_dollar"), F.asc("player_id")], k)
    return out.select("rank", "player_id", "name", "salary", "fantasy_points", "points_per_dollar")


TOP_VALUE_PLAYERS_SQL = """
WITH v AS (
  SELECT player_id, name, salary, fantasy_points, fantasy_points / salary AS points_per_dollar
  FROM players WHERE salary IS NOT NULL AND salary <> 0 AND fantasy_points IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY points_per_dollar DESC, player_id) AS INTEGER) AS rank,
  player_id, name, salary, fantasy_points, points_per_dollar
FROM v ORDER BY points_per_dollar DESC, player_id LIMIT 15
"""


def player_lookup(spark: SparkSession, tables_dir: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Players whose id is in ``ids``; by default the three smallest ids plus an unknown one."""
    players = table(spark, tables_dir, "players")
    if ids is None:
        wanted = players.select("player_id").orderBy("player_id").limit(3).unionByName(
            spark.range(1).select(F.lit(-1).cast("bigint").alias("player_id"))
        )
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "player_id bigint")
    return players.join(wanted.distinct(), "player_id", "left_semi")


PLAYER_LOOKUP_SQL = """
SELECT * FROM players
WHERE player_id IN (SELECT player_id FROM players ORDER BY player_id LIMIT 3) OR player_id = -1
"""


def player_filter(
    spark: SparkSession,
    tables_dir: str,
    position: str | None = "PG",
    team: str | None = None,
    salary_range: tuple[float, float] = (5000, 9000),
) -> DataFrame:
    """Players matching an optional position and team and an inclusive salary range."""
    players = table(spark, tables_dir, "players")
    cond = F.col("salary").between(salary_range[0], salary_range[1])
    if position is not None:
        cond = cond & (F.col("position") == position)
    if team is not None:
        cond = cond & (F.col("team") == team)
    return players.where(cond).select("player_id", "name", "team", "position", "salary", "fantasy_points")


PLAYER_FILTER_SQL = """
SELECT player_id, name, team, position, salary, fantasy_points FROM players
WHERE position = 'PG' AND salary BETWEEN 5000 AND 9000
"""


def player_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct positions and teams and the salary range, in one row."""
    players = table(spark, tables_dir, "players")
    positions = players.select("position").where(F.col("position").isNotNull()).distinct()
    teams = players.select("team").where(F.col("team").isNotNull()).distinct()
    sal = players.agg(F.min("salary").alias("salary_min"), F.max("salary").alias("salary_max"))
    return (
        positions.agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .crossJoin(teams.agg(F.sort_array(F.collect_list("team")).alias("teams")))
        .crossJoin(sal)
    )


PLAYER_FACETS_SQL = """
SELECT
  (SELECT list(DISTINCT position ORDER BY position) FROM players WHERE position IS NOT NULL) AS positions,
  (SELECT list(DISTINCT team ORDER BY team) FROM players WHERE team IS NOT NULL) AS teams,
  min(salary) AS salary_min, max(salary) AS salary_max
FROM players
"""


def histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of player fantasy points with their counts."""
    return R.equal_width_histogram(table(spark, tables_dir, "players"), "fantasy_points", bins)


HISTOGRAM_SQL = """
WITH v AS (SELECT fantasy_points AS v FROM players WHERE fantasy_points IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS width FROM v),
b AS (
  SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / width), 29) END AS INTEGER) AS bin, count(*) AS n
  FROM v CROSS JOIN r GROUP BY 1
)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * width AS bin_low, lo + (g.i + 1) * width AS bin_high,
  CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM r CROSS JOIN range(0, 30) g(i) LEFT JOIN b ON b.bin = g.i
"""


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of fantasy points per position."""
    return R.box_stats(table(spark, tables_dir, "players"), "position", "fantasy_points")


BOX_STATS_SQL = """
WITH v AS (SELECT position, fantasy_points AS v FROM players WHERE position IS NOT NULL AND fantasy_points IS NOT NULL),
q AS (
  SELECT position, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY position
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.position, n, q1, median, q3,
  min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
  count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM f JOIN v USING (position)
GROUP BY f.position, n, q1, median, q3
"""


def value_counts(spark: SparkSession, tables_dir: str, column: str = "contest_type") -> DataFrame:
    """Counts, shares and ranks of each contest type."""
    return R.value_counts(table(spark, tables_dir, "contests"), column)


VALUE_COUNTS_SQL = """
WITH c AS (SELECT contest_type AS value, count(*) AS count FROM contests WHERE contest_type IS NOT NULL GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share,
  CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
"""


def preview(
    spark: SparkSession,
    tables_dir: str,
    n: int = 10,
    side: str = "last",
    columns: Sequence[str] = ("contest_id", "name", "start_time", "status"),
) -> DataFrame:
    """First or last ``n`` contests by start time."""
    return R.preview(table(spark, tables_dir, "contests"), ["start_time", "contest_id"], n, side, columns)


PREVIEW_SQL = """
WITH l AS (SELECT contest_id, name, start_time, status FROM contests ORDER BY start_time DESC, contest_id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY start_time, contest_id) AS INTEGER) AS position, contest_id, name, start_time, status
FROM l
"""


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and numeric/text column counts per domain table."""
    parts = [R.table_shape(n, table(spark, tables_dir, n)) for n in DOMAIN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_SUMMARY_SQL = """
WITH cols AS (
  SELECT table_name, count(*) AS n_columns,
    count(*) FILTER (WHERE data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE')
                        OR data_type LIKE 'DECIMAL%') AS numeric_columns,
    count(*) FILTER (WHERE data_type = 'VARCHAR') AS categorical_columns
  FROM information_schema.columns
  WHERE table_name IN ('players','contests','user_entries','market_odds','user_profiles')
  GROUP BY table_name
),
n AS (
  SELECT 'players' AS t, count(*) AS c FROM players UNION ALL SELECT 'contests', count(*) FROM contests
  UNION ALL SELECT 'user_entries', count(*) FROM user_entries UNION ALL SELECT 'market_odds', count(*) FROM market_odds
  UNION ALL SELECT 'user_profiles', count(*) FROM user_profiles
)
SELECT t AS dataset, c AS n_rows, CAST(n_columns AS INTEGER) AS n_columns,
  CAST(numeric_columns AS INTEGER) AS numeric_columns, CAST(categorical_columns AS INTEGER) AS categorical_columns
FROM n JOIN cols ON cols.table_name = n.t
"""


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, share of missing cells and exact duplicates per domain table."""
    parts = [R.table_quality(n, table(spark, tables_dir, n)) for n in DOMAIN_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_sql() -> str:
    import_cols = {
        "players": [
            "player_id", "name", "team", "position", "games_played", "points_avg", "assists_avg", "rebounds_avg",
            "steals_avg", "blocks_avg", "turnovers_avg", "fg_pct", "fantasy_points", "salary", "consistency_score",
            "injury_status", "updated_at",
        ],
        "contests": [
            "contest_id", "name", "sport", "contest_type", "entry_fee", "prize_pool", "max_entries",
            "current_entries", "start_time", "status",
        ],
        "user_entries": ["entry_id", "user_id", "contest_id", "lineup", "total_score", "payout", "entry_time", "rank"],
        "market_odds": [
            "market_id", "event_id", "sport", "market_type", "bookmaker", "selection", "opening_line",
            "closing_line", "opening_odds", "closing_odds", "result", "timestamp",
        ],
        "user_profiles": [
            "user_id", "username", "total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won",
            "net_profit", "risk_score", "join_date", "last_active", "total_contests", "account_tier",
        ],
    }
    parts = []
    for t, cols in import_cols.items():
        nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
        parts.append(
            f"SELECT '{t}' AS dataset, count(*) AS n_rows, CAST({len(cols)} AS INTEGER) AS n_columns, "
            f"100.0 * ({nulls}) / (count(*) * {len(cols)}) AS missing_pct, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_SUMMARY_SQL = _quality_sql()

COMPARED_METRICS = ["rmse", "mae", "r2", "accuracy", "f1_weighted", "log_loss", "brier_score", "roc_auc", "anomaly_rate"]


def model_comparison(spark: SparkSession, tables_dir: str, metrics: Sequence[str] = COMPARED_METRICS) -> DataFrame:
    """Latest non-null value of each chosen metric, one column per metric, one row per model."""
    hist = table(spark, tables_dir, "metric_history").where(F.col("value").isNotNull())
    latest = hist.groupBy("model_name", "metric").agg(
        F.max_by("value", F.struct("evaluated_at", "record_id")).alias("value")
    )
    return latest.groupBy("model_name").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    )


def _comparison_sql() -> str:
    cols = ", ".join(f"max(CASE WHEN metric = '{m}' THEN value END) AS {m}" for m in COMPARED_METRICS)
    return f"""
WITH l AS (
  SELECT model_name, metric, arg_max(value, (evaluated_at, record_id)) AS value
  FROM metric_history WHERE value IS NOT NULL GROUP BY model_name, metric
)
SELECT model_name, {cols} FROM l GROUP BY model_name
"""


MODEL_COMPARISON_SQL = _comparison_sql()
