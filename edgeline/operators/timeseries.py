"""Analysis of many keyed time series at once: decomposition, stationarity,
autocorrelation, flat forecasts and summaries.

A series is ``(key, ts, value)``; every window is partitioned by the series
key, so each series is handled by one task and many series spread over the
cluster.  Positions are dense row numbers in time order (missing days are
skipped, not filled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeline.functions.distributions import t_pvalue


def daily_counts(df: DataFrame, key: str, ts: str, value: str = "value") -> DataFrame:
    """Rows per key and calendar day of ``ts``."""
    return df.where(F.col(ts).isNotNull()).groupBy(key, F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias(value)
    )


def with_positions(series: DataFrame, key: str, ts: str = "day") -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts)
    return series.withColumns(
        {"_i": F.row_number().over(w) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy(key))}
    )


def decompose(series: DataFrame, key: str, ts: str = "day", value: str = "value") -> DataFrame:
    """Additive decomposition: centred-mean trend (full windows only), per-phase seasonal, residual.

    The period is 7 for series longer than 21 points, else 3.
    """
    pos = with_positions(series, key, ts)
    base = Window.partitionBy(key).orderBy(ts)
    frames = {}
    for p in (3, 7):
        frame = base.rowsBetween(-(p // 2), (p - 1) // 2)
        frames[p] = (F.avg(value).over(frame), F.count(value).over(frame))
    period = F.when(F.col("_n") > 21, F.lit(7)).otherwise(F.lit(3))
    trend = F.when(
        period == 7, F.when(frames[7][1] == 7, frames[7][0])
    ).otherwise(F.when(frames[3][1] == 3, frames[3][0]))
    out = pos.withColumns({"_p": period, "trend": trend})
    out = out.withColumns({"_phase": F.col("_i") % F.col("_p"), "_det": F.col(value) - F.col("trend")})
    seasonal = out.groupBy(key, "_phase").agg(F.avg("_det").alias("seasonal"))
    return (
        out.join(seasonal, [key, "_phase"], "left")
        .withColumn("seasonal", F.coalesce(F.col("seasonal"), F.lit(0.0)))
        .withColumn("residual", F.col(value) - F.col("trend") - F.col("seasonal"))
        .select(key, ts, value, "trend", "seasonal", "residual")
    )


def stationarity(series: DataFrame, key: str, ts: str = "day", value: str = "value") -> DataFrame:
    """Split-half pooled t-test of means and ratio of population variances, per series."""
    pos = with_positions(series, key, ts)
    first = F.col("_i") < F.floor(F.col("_n") / 2)
    v = F.col(value).cast("double")
    stats = pos.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(first, v)).alias("n_a"),
        F.avg(F.when(first, v)).alias("m_a"),
        F.var_samp(F.when(first, v)).alias("vs_a"),
        F.var_pop(F.when(first, v)).alias("vp_a"),
        F.count(F.when(~first, v)).alias("n_b"),
        F.avg(F.when(~first, v)).alias("m_b"),
        F.var_samp(F.when(~first, v)).alias("vs_b"),
        F.var_pop(F.when(~first, v)).alias("vp_b"),
    )
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    sp2 = ((na - 1) * F.col("vs_a") + (nb - 1) * F.col("vs_b")) / (na + nb - 2)
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("m_a") - F.col("m_b")) / (F.sqrt(sp2) * F.sqrt(1.0 / na + 1.0 / nb)))
    out = stats.withColumns(
        {
            "t_stat": t,
            "variance_ratio": F.try_divide(F.col("vp_a"), F.col("vp_b")),
        }
    )
    out = out.withColumn("p_value", t_pvalue(F.col("t_stat"), na + nb - 2))
    stationary = (F.col("p_value") > 0.05) & (F.col("variance_ratio") > 0.5) & (F.col("variance_ratio") < 2)
    return out.select(
        key, "n", "t_stat", "p_value", "variance_ratio", F.coalesce(stationary, F.lit(False)).alias("is_stationary")
    )


def autocorrelation(series: DataFrame, key: str, ts: str = "day", value: str = "value", max_lags: int = 20) -> DataFrame:
    """Lag-k autocorrelation averaged over the n - k pairs, lags 0..min(max_lags, n // 2)."""
    base = Window.partitionBy(key).orderBy(ts)
    whole = Window.partitionBy(key)
    v = F.col(value).cast("double")
    pos = series.withColumns(
        {"_n": F.count(F.lit(1)).over(whole), "_m": F.avg(v).over(whole), "_v": F.var_pop(v).over(whole)}
    )
    leads = F.array(*[F.lead(v, k).over(base) for k in range(max_lags + 1)])
    with_leads = pos.select(key, "_n", "_m", "_v", v.alias("_x"), leads.alias("_leads"))
    pairs = with_leads.select(key, "_n", "_m", "_v", "_x", F.posexplode("_leads").alias("lag", "_y")).where(
        F.col("_y").isNotNull() & (F.col("lag") <= F.floor(F.col("_n") / 2))
    )
    acf = pairs.groupBy(key, "lag", "_n", "_v").agg(
        F.avg((F.col("_x") - F.col("_m")) * (F.col("_y") - F.col("_m"))).alias("_cov")
    )
    value_acf = (
        F.when(F.col("lag") == 0, F.lit(1.0))
        .when(F.col("_v") == 0, F.lit(0.0))
        .otherwise(F.col("_cov") / F.col("_v"))
    )
    band = F.lit(1.96) / F.sqrt(F.col("_n").cast("double"))
    return acf.select(
        key, F.col("lag").cast("int"), value_acf.alias("acf"), band.alias("band")
    ).withColumn("significant", F.abs(F.col("acf")) > F.col("band"))


def flat_forecast(series: DataFrame, key: str, ts: str = "day", value: str = "value", periods: int = 10,
                  window: int = 5, band_window: int = 20) -> DataFrame:
    """Exponential (repeats the last value) and moving-average forecasts with 1.96-sd bands."""
    recent = Window.partitionBy(key).orderBy(F.desc(ts))
    v = F.col(value).cast("double")
    ranked = series.withColumn("_back", F.row_number().over(recent))
    last = ranked.groupBy(key).agg(
        F.max(ts).alias("_last_day"),
        F.max(F.when(F.col("_back") == 1, v)).alias("_last"),
        F.avg(F.when(F.col("_back") <= window, v)).alias("_ma"),
        F.stddev_pop(F.when(F.col("_back") <= band_window, v)).alias("_sd"),
    )
    methods = F.array(
        F.struct(F.lit("exponential").alias("method"), F.col("_last").alias("forecast")),
        F.struct(F.lit("moving_average").alias("method"), F.col("_ma").alias("forecast")),
    )
    steps = last.select(
        key, "_last_day", "_sd", F.inline(methods), F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step")
    )
    band = F.lit(1.96) * F.col("_sd")
    return steps.select(
        key,
        "method",
        F.col("step").cast("int"),
        F.date_add("_last_day", F.col("step")).alias("forecast_date"),
        "forecast",
        (F.col("forecast") - band).alias("lower"),
        (F.col("forecast") + band).alias("upper"),
    )


def summary(series: DataFrame, key: str, ts: str = "day", value: str = "value") -> DataFrame:
    """Count, span, mean, range, direction (last against first) and volatility per series."""
    v = F.col(value).cast("double")
    agg = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ts).alias("start_date"),
        F.max(ts).alias("end_date"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min_by(v, F.col(ts)).alias("_first"),
        F.max_by(v, F.col(ts)).alias("_last"),
        F.stddev_samp(v).alias("_sd"),
    )
    vol = F.when((F.col("mean") == 0) | (F.col("n") == 1), F.lit(0.0)).otherwise(F.col("_sd") / F.col("mean"))
    return agg.select(
        key, "n", "start_date", "end_date", "mean", "min", "max",
        F.when(F.col("_last") > F.col("_first"), "upward").otherwise("downward").alias("direction"),
        vol.alias("volatility"),
    )
