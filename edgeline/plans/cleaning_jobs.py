"""Cleaning, validation and generic feature jobs over the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.operators import cleaning as C
from edgeline.operators import generic as G
from edgeline.operators.validation import CONTRACTS, validate
from edgeline.sources.tables import fresh_path, store_path, table

PROFILE_COLUMNS = [
    "user_id", "username", "total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won",
    "net_profit", "risk_score", "join_date", "last_active", "total_contests", "account_tier",
]
PROFILE_NUMERIC = [
    "user_id", "total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won", "net_profit",
    "risk_score", "total_contests",
]


def clean_table(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Generic cleaning of the user profiles; the one-row report is appended to a report table."""
    result = C.clean(table(spark, tables_dir, "user_profiles"))
    path = report_path or store_path(spark, "reports", "clean_table")
    result.report.withColumn("reported_at", F.localtimestamp()).write.mode("append").parquet(path)
    return result.data


def _clean_sql() -> str:
    nums = [c for c in PROFILE_NUMERIC]
    filled = []
    for c in PROFILE_COLUMNS:
        if c in nums:
            filled.append(f"coalesce({c}, CAST((SELECT quantile_cont({c}, 0.5) FROM d) AS {{t_{c}}})) AS {c}")
        elif c in ("username", "account_tier"):
            filled.append(
                f"coalesce({c}, (SELECT coalesce(min(v) FILTER (WHERE n = mx), 'unknown') FROM "
                f"(SELECT {c} AS v, count(*) AS n, max(count(*)) OVER () AS mx FROM d WHERE {c} IS NOT NULL GROUP BY 1))) AS {c}"
            )
        else:
            filled.append(c)
    types = {c: ("DOUBLE" if c in ("win_rate", "avg_entry_fee", "total_wagered", "total_won", "net_profit", "risk_score") else "BIGINT") for c in nums}
    body = ",\n  ".join(filled).format(**{f"t_{c}": t for c, t in types.items()})
    fences = ", ".join(
        f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
        for c in nums
    )
    keep = " AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN lo_{c} AND hi_{c}" for c in nums)
    return f"""
WITH d AS (SELECT DISTINCT * FROM user_profiles),
f AS (SELECT
  {body}
  FROM d),
b AS (SELECT {fences} FROM f)
SELECT {", ".join(PROFILE_COLUMNS)} FROM f CROSS JOIN b WHERE {keep}
"""


CLEAN_TABLE_SQL = _clean_sql()


def dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the entries table."""
    return C.dedupe(table(spark, tables_dir, "user_entries"))


DEDUPE_SQL = "SELECT DISTINCT * FROM user_entries"


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share per column of the game log and whether the column is kept."""
    return C.null_report(table(spark, tables_dir, "player_game_logs"))


GAME_LOG_COLUMNS = [
    "stat_id", "game_id", "player_id", "team", "opponent", "game_date", "season", "min", "pts", "ast", "reb", "stl",
    "blk", "turnover", "fg_pct", "fg3_pct", "ft_pct", "salary", "fantasy_points", "updated_at",
]

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct, "
    f"NOT (100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) > 50) AS kept FROM player_game_logs"
    for c in GAME_LOG_COLUMNS
)

PLAYER_NUMERIC = [
    "games_played", "points_avg", "assists_avg", "rebounds_avg", "steals_avg", "blocks_avg", "turnovers_avg",
    "fg_pct", "fantasy_points", "salary", "consistency_score",
]


def impute_numeric(spark: SparkSession, tables_dir: str, strategy: str = "median") -> DataFrame:
    """Numeric player columns with nulls filled by the column median, as double."""
    players = table(spark, tables_dir, "players")
    out = C.impute_numeric(players, strategy, keep=["player_id"])
    return out.select("player_id", *C.numeric_fields(players, exclude=["player_id"]))


IMPUTE_NUMERIC_SQL = "SELECT player_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont({c}, 0.5) FROM players)) AS {c}" for c in PLAYER_NUMERIC
) + " FROM players"


def impute_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text player columns with nulls filled by the most frequent value or 'unknown'."""
    out = C.impute_categorical(table(spark, tables_dir, "players"), ["name", "team", "position", "injury_status"])
    return out.select("player_id", "name", "team", "position", "injury_status")


def _mode_fill_sql(col: str, src: str) -> str:
    return (
        f"coalesce({col}, (SELECT coalesce(min(v) FILTER (WHERE n = mx), 'unknown') FROM "
        f"(SELECT {col} AS v, count(*) AS n, max(count(*)) OVER () AS mx FROM {src} WHERE {col} IS NOT NULL GROUP BY 1))) AS {col}"
    )


IMPUTE_CATEGORICAL_SQL = "SELECT player_id, " + ", ".join(
    _mode_fill_sql(c, "players") for c in ["name", "team", "position", "injury_status"]
) + " FROM players"

MARKET_NUMERIC = ["market_id", "event_id", "opening_line", "closing_line", "opening_odds", "closing_odds", "result"]


def filter_outliers_iqr(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """Market rows inside the IQR fences on every numeric column."""
    return C.filter_outliers_iqr(table(spark, tables_dir, "market_odds"), threshold)


FILTER_OUTLIERS_IQR_SQL = (
    "WITH b AS (SELECT "
    + ", ".join(
        f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo_{c}, "
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
        for c in MARKET_NUMERIC
    )
    + " FROM market_odds)\nSELECT m.* FROM market_odds m CROSS JOIN b WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN lo_{c} AND hi_{c}" for c in MARKET_NUMERIC)
)

BET_NUMERIC = ["bet_id", "user_id", "market_id", "odds", "estimated_probability", "stake"]


def filter_outliers_zscore(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """Bets within 1.5 sample deviations of the mean on every non-constant numeric column."""
    return C.filter_outliers_zscore(table(spark, tables_dir, "bet_slips"), threshold)


FILTER_OUTLIERS_ZSCORE_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in BET_NUMERIC)
    + " FROM bet_slips)\nSELECT b.* FROM bet_slips b CROSS JOIN s WHERE "
    + " AND ".join(
        f"{c} IS NOT NULL AND (coalesce(s_{c}, 0) = 0 OR abs({c} - m_{c}) / s_{c} < 1.5)" for c in BET_NUMERIC
    )
)


def validate_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, user profiles and contests checked against their shipped contracts."""
    parts = [validate(table(spark, tables_dir, t), CONTRACTS[t], t) for t in ("players", "user_profiles", "contests")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def datetime_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of the contest start time."""
    out = G.datetime_features(table(spark, tables_dir, "contests"))
    return out.select("contest_id", *[f"start_time_{p}" for p in ("year", "month", "dayofweek", "hour", "is_weekend")])


DATETIME_FEATURES_SQL = """
SELECT contest_id, CAST(year(start_time) AS INTEGER) AS start_time_year, CAST(month(start_time) AS INTEGER) AS start_time_month,
  CAST(isodow(start_time) - 1 AS INTEGER) AS start_time_dayofweek, CAST(hour(start_time) AS INTEGER) AS start_time_hour,
  CAST(CASE WHEN isodow(start_time) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS start_time_is_weekend
FROM contests
"""

RATIO_COLUMNS = ["user_id", "total_entries", "win_rate", "avg_entry_fee", "total_wagered"]


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise ratios of the first five numeric profile columns."""
    out = G.ratio_features(table(spark, tables_dir, "user_profiles"))
    names = [f"{a}_to_{b}_ratio" for i, a in enumerate(RATIO_COLUMNS) for b in RATIO_COLUMNS[i + 1:]]
    return out.select("user_id", *names)


RATIO_FEATURES_SQL = "SELECT user_id, " + ", ".join(
    f"CASE WHEN {b} = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / {b} END AS {a}_to_{b}_ratio"
    for i, a in enumerate(RATIO_COLUMNS) for b in RATIO_COLUMNS[i + 1:]
) + " FROM user_profiles"

ZSCORE_COLUMNS = ["player_id", "games_played", "points_avg", "assists_avg", "rebounds_avg"]


def zscore_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores and tie-averaged percentile ranks of the first five numeric player columns."""
    out = G.statistical_features(table(spark, tables_dir, "players"))
    return out.select(
        "player_id", *[f"{c}_zscore" for c in ZSCORE_COLUMNS], *[f"{c}_pct_rank" for c in ZSCORE_COLUMNS]
    )


def _zscore_features_sql() -> str:
    z = ", ".join(
        f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN NULL ELSE ({c} - m_{c}) / s_{c} END AS {c}_zscore" for c in ZSCORE_COLUMNS
    )
    r = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE ((SELECT count(*) FROM players q WHERE q.{c} < p.{c}) + "
        f"((SELECT count(*) FROM players q WHERE q.{c} = p.{c}) + 1) / 2.0) / (SELECT count({c}) FROM players) END AS {c}_pct_rank"
        for c in ZSCORE_COLUMNS
    )
    s = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ZSCORE_COLUMNS)
    return f"SELECT player_id, {z}, {r} FROM players p CROSS JOIN (SELECT {s} FROM players)"


ZSCORE_FEATURES_SQL = _zscore_features_sql()


def create_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features, ratios and statistics over the user profiles."""
    return G.create_features(table(spark, tables_dir, "user_profiles"))


SCALED_COLUMNS = ["points_avg", "assists_avg", "rebounds_avg", "fantasy_points", "salary"]


def scale_standard(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Standardised player stat columns; the fitted parameters are saved for later rows."""
    players = table(spark, tables_dir, "players")
    model = G.fit_standard_scaler(players, SCALED_COLUMNS)
    model.save(spark, model_path or fresh_path(spark, "scalers", "standard"))
    return model.transform(players).select("player_id", *SCALED_COLUMNS)


def _scale_sql(kind: str) -> str:
    if kind == "standard":
        stats = ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS b_{c}" for c in SCALED_COLUMNS)
        expr = "CASE WHEN {c} IS NULL THEN NULL WHEN b_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / b_{c} END AS {c}"
    else:
        stats = ", ".join(f"min({c}) AS a_{c}, max({c}) - min({c}) AS b_{c}" for c in SCALED_COLUMNS)
        expr = "CASE WHEN {c} IS NULL THEN NULL WHEN b_{c} = 0 THEN 0.0 ELSE CAST({c} - a_{c} AS DOUBLE) / b_{c} END AS {c}"
    cols = ", ".join(expr.format(c=c) for c in SCALED_COLUMNS)
    return f"SELECT player_id, {cols} FROM players CROSS JOIN (SELECT {stats} FROM players)"


SCALE_STANDARD_SQL = _scale_sql("standard")


def scale_minmax(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Player stat columns scaled to [0, 1]; the fitted bounds are saved for later rows."""
    players = table(spark, tables_dir, "players")
    model = G.fit_minmax_scaler(players, SCALED_COLUMNS)
    model.save(spark, model_path or fresh_path(spark, "scalers", "minmax"))
    return model.transform(players).select("player_id", *SCALED_COLUMNS)


SCALE_MINMAX_SQL = _scale_sql("minmax")


def encode_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot columns for contest sport and type, first sorted value dropped."""
    contests = table(spark, tables_dir, "contests")
    model = G.fit_one_hot(contests, ["sport", "contest_type"])
    out = model.transform(contests.select("contest_id", "sport", "contest_type"))
    return out


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based codes of player names in sorted order, nulls as their own class."""
    out = G.label_encode(table(spark, tables_dir, "players").select("player_id", "name"), "name", "name_code")
    return out.select("player_id", "name_code")


ENCODE_LABEL_SQL = """
WITH t AS (SELECT player_id, coalesce(name, 'nan') AS v FROM players),
c AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS name_code FROM (SELECT DISTINCT v FROM t))
SELECT player_id, name_code FROM t JOIN c USING (v)
"""
