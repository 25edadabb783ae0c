"""Statistical test, bootstrap and time-series jobs over the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.columns import implied_probability
from edgeline.operators import bootstrap as B
from edgeline.operators import stats as S
from edgeline.operators import timeseries as TS
from edgeline.sources.tables import table


def ab_test(spark: SparkSession, tables_dir: str, control: str = "standard", treatment: str = "premium") -> DataFrame:
    """Win rate of premium (treatment) against standard (control) accounts."""
    users = table(spark, tables_dir, "user_profiles").where(F.col("win_rate").isNotNull())
    t = S.ttest_independent(users, "win_rate", "account_tier", treatment, control)
    lift = F.col("mean_a") - F.col("mean_b")
    lift_pct = F.when(F.col("mean_b") == 0, F.lit(0.0)).otherwise(100.0 * lift / F.col("mean_b"))
    sig = F.col("significant")
    rec = (
        F.when(sig & (lift > 0), "Deploy treatment").when(sig, "Keep control").otherwise("Gather more data")
    )
    return t.select(
        F.col("n_b").alias("n_control"),
        F.col("n_a").alias("n_treatment"),
        F.col("mean_b").alias("control_mean"),
        F.col("mean_a").alias("treatment_mean"),
        lift.alias("lift"),
        lift_pct.alias("lift_pct"),
        "t_stat",
        "p_value",
        "significant",
        rec.alias("recommendation"),
    )


def ttest_independent(spark: SparkSession, tables_dir: str, a: str = "PG", b: str = "C") -> DataFrame:
    """Pooled t-test of fantasy points between two positions, with Cohen's d."""
    players = table(spark, tables_dir, "players").where(F.col("fantasy_points").isNotNull())
    t = S.ttest_independent(players, "fantasy_points", "position", a, b)
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    return t.select(
        "n_a", "n_b", "mean_a", "mean_b", F.when(enough, F.col("mean_diff")).alias("mean_diff"),
        "t_stat", "df", "p_value", "cohens_d", "significant",
    )


def ttest_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired t-test of opening against closing implied probability, per sport."""
    m = table(spark, tables_dir, "market_odds").select(
        "sport", implied_probability("opening_odds").alias("a"), implied_probability("closing_odds").alias("b")
    )
    out = S.ttest_paired(m, "a", "b", by=["sport"])
    return out.select("sport", "n", "mean_a", "mean_b", "mean_diff", "t_stat", "df", "p_value", "cohens_d", "significant")


def chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independence of contest sport and contest type."""
    return S.chi_square(table(spark, tables_dir, "contests"), "sport", "contest_type")


def anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of fantasy points across positions."""
    return S.anova(table(spark, tables_dir, "players"), "fantasy_points", "position")


def normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether fantasy points are normally distributed within each position."""
    return S.normality(table(spark, tables_dir, "players"), "fantasy_points", "position")


NORMALITY_SQL = """
WITH m AS (SELECT position, avg(fantasy_points) AS mean FROM players GROUP BY 1),
s AS (
  SELECT position, count(fantasy_points) AS n, avg((fantasy_points - mean) ^ 2) AS m2,
         avg((fantasy_points - mean) ^ 3) AS m3, avg((fantasy_points - mean) ^ 4) AS m4
  FROM players JOIN m USING (position) GROUP BY 1
),
k AS (
  SELECT position, n, CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END AS skewness, CASE WHEN m2 > 0 THEN m4 / m2 ^ 2 - 3 END AS kurtosis
  FROM s WHERE n >= 3
),
j AS (SELECT *, n / 6 * (skewness ^ 2 + kurtosis ^ 2 / 4) AS jb_stat FROM k)
SELECT position, n, skewness, kurtosis, jb_stat, exp(-jb_stat / 2) AS p_value, exp(-jb_stat / 2) > 0.05 AS is_normal FROM j
"""


def bootstrap_ci(spark: SparkSession, tables_dir: str, statistic: str = "mean",
                 replicates: int = B.DEFAULT_REPLICATES, seed: int = 42) -> DataFrame:
    """Bootstrap interval of the mean settled entry score per contest sport."""
    entries = table(spark, tables_dir, "user_entries").distinct().where(F.col("total_score").isNotNull())
    contests = table(spark, tables_dir, "contests").select("contest_id", "sport")
    data = entries.select("entry_id", "contest_id", "total_score").join(contests, "contest_id")
    return B.bootstrap_ci(data, "total_score", by=["sport"], statistic=statistic,
                          replicates=replicates, seed=seed)


def market_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market rows per sport, the series the time-series jobs analyse."""
    return TS.daily_counts(table(spark, tables_dir, "market_odds"), "sport", "timestamp")


SERIES_SQL = "s AS (SELECT sport, CAST(timestamp AS DATE) AS day, count(*) AS value FROM market_odds GROUP BY 1, 2)"


def ts_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of each sport's daily market count."""
    return TS.decompose(market_series(spark, tables_dir), "sport")


TS_DECOMPOSE_SQL = f"""
WITH {SERIES_SQL},
p AS (
  SELECT *, row_number() OVER (PARTITION BY sport ORDER BY day) - 1 AS i,
    CASE WHEN count(*) OVER (PARTITION BY sport) > 21 THEN 7 ELSE 3 END AS per,
    avg(value) OVER (PARTITION BY sport ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS t3,
    count(value) OVER (PARTITION BY sport ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS c3,
    avg(value) OVER (PARTITION BY sport ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS t7,
    count(value) OVER (PARTITION BY sport ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS c7
  FROM s
),
t AS (
  SELECT *, CASE WHEN per = 7 THEN (CASE WHEN c7 = 7 THEN t7 END) ELSE (CASE WHEN c3 = 3 THEN t3 END) END AS trend
  FROM p
),
se AS (SELECT sport, i % per AS ph, avg(value - trend) AS seasonal FROM t GROUP BY 1, 2)
SELECT t.sport, t.day, t.value, t.trend, coalesce(se.seasonal, 0.0) AS seasonal,
  t.value - t.trend - coalesce(se.seasonal, 0.0) AS residual
FROM t LEFT JOIN se ON se.sport = t.sport AND se.ph = t.i % t.per
"""


def ts_stationarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-half stationarity check of each sport's daily market count."""
    return TS.stationarity(market_series(spark, tables_dir), "sport")


def ts_autocorrelation(spark: SparkSession, tables_dir: str, max_lags: int = 20) -> DataFrame:
    """Autocorrelation of each sport's daily market count at lags 0 to 20."""
    return TS.autocorrelation(market_series(spark, tables_dir), "sport", max_lags=max_lags)


TS_AUTOCORRELATION_SQL = f"""
WITH {SERIES_SQL},
p AS (
  SELECT *, row_number() OVER (PARTITION BY sport ORDER BY day) - 1 AS i, count(*) OVER (PARTITION BY sport) AS n,
    avg(value) OVER (PARTITION BY sport) AS m, var_pop(value) OVER (PARTITION BY sport) AS v
  FROM s
),
l AS (SELECT DISTINCT sport, n, v, CAST(k AS INTEGER) AS lag FROM p, range(0, 21) r(k) WHERE k <= n // 2),
c AS (
  SELECT l.sport, l.lag, l.n, l.v, avg((a.value - a.m) * (b.value - b.m)) AS cov
  FROM l JOIN p a ON a.sport = l.sport JOIN p b ON b.sport = l.sport AND b.i = a.i + l.lag
  GROUP BY 1, 2, 3, 4
)
SELECT sport, lag, CASE WHEN lag = 0 THEN 1.0 WHEN v = 0 THEN 0.0 ELSE cov / v END AS acf,
  1.96 / sqrt(n) AS band,
  abs(CASE WHEN lag = 0 THEN 1.0 WHEN v = 0 THEN 0.0 ELSE cov / v END) > 1.96 / sqrt(n) AS significant
FROM c
"""


def ts_forecast(spark: SparkSession, tables_dir: str, periods: int = 10) -> DataFrame:
    """Ten-day flat forecasts of each sport's daily market count."""
    return TS.flat_forecast(market_series(spark, tables_dir), "sport", periods=periods)


TS_FORECAST_SQL = f"""
WITH {SERIES_SQL},
b AS (SELECT *, row_number() OVER (PARTITION BY sport ORDER BY day DESC) AS back FROM s),
a AS (
  SELECT sport, max(day) AS last_day, max(value) FILTER (WHERE back = 1) AS last,
    avg(value) FILTER (WHERE back <= 5) AS ma, stddev_pop(value) FILTER (WHERE back <= 20) AS sd
  FROM b GROUP BY sport
),
f AS (
  SELECT sport, 'exponential' AS method, last_day, CAST(last AS DOUBLE) AS forecast, sd FROM a
  UNION ALL SELECT sport, 'moving_average', last_day, ma, sd FROM a
)
SELECT sport, method, CAST(h AS INTEGER) AS step, CAST(last_day + CAST(h AS INTEGER) AS DATE) AS forecast_date,
  forecast, forecast - 1.96 * sd AS lower, forecast + 1.96 * sd AS upper
FROM f, range(1, 11) r(h)
"""


def ts_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, level, range, direction and volatility of each sport's daily market count."""
    return TS.summary(market_series(spark, tables_dir), "sport")


TS_SUMMARY_SQL = f"""
WITH {SERIES_SQL}
SELECT sport, count(*) AS n, min(day) AS start_date, max(day) AS end_date, avg(value) AS mean,
  CAST(min(value) AS DOUBLE) AS min, CAST(max(value) AS DOUBLE) AS max,
  CASE WHEN arg_max(value, day) > arg_min(value, day) THEN 'upward' ELSE 'downward' END AS direction,
  CASE WHEN avg(value) = 0 OR count(*) = 1 THEN 0.0 ELSE stddev_samp(value) / avg(value) END AS volatility
FROM s GROUP BY sport
"""
