"""Profiling jobs over the user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeline.operators import profiling as PR
from edgeline.sources.tables import table

NUMERIC = [
    "user_id", "total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won", "net_profit",
    "risk_score", "total_contests",
]
TEXT = ["username", "account_tier"]
ALL = [
    "user_id", "username", "total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won",
    "net_profit", "risk_score", "join_date", "last_active", "total_contests", "account_tier",
]


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_profiles")


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, column lists by kind and exact duplicate rows of the user profiles."""
    return PR.overview(_profiles(spark, tables_dir))


PROFILE_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, CAST({len(ALL)} AS INTEGER) AS n_columns,
  [{", ".join(repr(c) for c in NUMERIC)}] AS numeric_columns,
  [{", ".join(repr(c) for c in TEXT)}] AS categorical_columns,
  ['join_date', 'last_active'] AS datetime_columns,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_profiles)) AS duplicate_rows
FROM user_profiles
"""


def _long_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM user_profiles" for c in NUMERIC
    )


LONG_SQL = f"lv AS ({_long_sql()})"

MOMENTS_SQL = f"""{LONG_SQL},
mo AS (
  SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    CASE WHEN count(value) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness,
    CASE WHEN count(value) < 4 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE kurtosis(value) END AS kurtosis
  FROM lv GROUP BY column_name
)"""


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric profile column."""
    return PR.numeric_summary(_profiles(spark, tables_dir))


PROFILE_NUMERIC_SQL = f"""
WITH {MOMENTS_SQL}
SELECT column_name, count, mean, std, min, q25, q50, q75, max, skewness, kurtosis,
  CASE WHEN mean = 0 THEN NULL ELSE std / mean END AS cv
FROM mo
"""


def profile_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten values of every text profile column with distinct and null counts."""
    return PR.categorical_summary(_profiles(spark, tables_dir))


PROFILE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank,
    {c} AS value, count(*) AS count,
    (SELECT count(DISTINCT {c}) FROM user_profiles) AS n_distinct,
    (SELECT count(*) FROM user_profiles WHERE {c} IS NULL) AS n_null
  FROM user_profiles WHERE {c} IS NOT NULL GROUP BY {c}
) WHERE rank <= 10"""
    for c in TEXT
)


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column null counts and shares with table totals and complete rows."""
    return PR.missing_summary(_profiles(spark, tables_dir))


def _missing_sql() -> str:
    cols = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM user_profiles" for c in ALL
    )
    total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in ALL)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ALL)
    return f"""
WITH m AS ({cols}),
t AS (SELECT count(*) AS n, {total} AS total_missing, count(*) FILTER (WHERE {complete}) AS complete_rows FROM user_profiles)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct, CAST(total_missing AS BIGINT) AS total_missing,
  complete_rows, 100.0 * complete_rows / n AS complete_pct
FROM m CROSS JOIN t WHERE missing > 0
"""


PROFILE_MISSING_SQL = _missing_sql()


def profile_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of numeric profile columns."""
    return PR.correlations(_profiles(spark, tables_dir))


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                f"CASE WHEN regr_count({a}, {b}) < 2 OR regr_sxx({a}, {b}) * regr_syy({a}, {b}) <= 0 THEN NULL "
                f"ELSE regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS r FROM user_profiles"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATIONS_SQL = _corr_sql()
PROFILE_CORRELATIONS_SQL = CORRELATIONS_SQL


def profile_high_correlations(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs with absolute correlation above 0.7, strongest first."""
    return PR.high_correlations(_profiles(spark, tables_dir), threshold)


def _high_corr_sql() -> str:
    pos = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(NUMERIC))
    return f"""
WITH c AS ({CORRELATIONS_SQL})
SELECT column_a, column_b, r,
  CAST(row_number() OVER (ORDER BY abs(r) DESC, CASE column_a {pos} END, CASE column_b {pos} END) AS INTEGER) AS strength_rank
FROM c WHERE abs(r) > 0.7
"""


PROFILE_HIGH_CORRELATIONS_SQL = _high_corr_sql()


def profile_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre, mode, spread, shape and quartiles of every numeric profile column."""
    return PR.distribution_summary(_profiles(spark, tables_dir))


PROFILE_DISTRIBUTIONS_SQL = f"""
WITH {MOMENTS_SQL},
md AS (
  SELECT column_name, min(value) FILTER (WHERE n = mx) AS mode FROM (
    SELECT column_name, value, count(*) AS n, max(count(*)) OVER (PARTITION BY column_name) AS mx
    FROM lv WHERE value IS NOT NULL GROUP BY column_name, value
  ) GROUP BY column_name
)
SELECT column_name, mean, q50 AS median, mode, std, skewness, kurtosis, q25, q75, q75 - q25 AS iqr
FROM mo LEFT JOIN md USING (column_name)
"""


def profile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the 1.5 IQR fences per numeric profile column."""
    return PR.outlier_summary(_profiles(spark, tables_dir))


PROFILE_OUTLIERS_SQL = f"""
WITH {LONG_SQL},
f AS (
  SELECT column_name, quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower,
    quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper
  FROM lv GROUP BY column_name
),
o AS (
  SELECT column_name, lower, upper, count(*) FILTER (WHERE value < lower OR value > upper) AS outliers, count(value) AS n
  FROM lv JOIN f USING (column_name) WHERE value IS NOT NULL GROUP BY column_name, lower, upper
)
SELECT column_name, outliers, 100.0 * outliers / n AS outlier_pct, lower, upper FROM o WHERE outliers > 0
"""


def profile_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven profile sections as ``(section, column_name, metric, value)`` rows."""
    return PR.full_profile(_profiles(spark, tables_dir))
