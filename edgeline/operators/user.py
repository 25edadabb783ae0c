"""User features: engagement, financials, rule-based risk and entry statistics.

Profiles are one row per user; entries are the largest table and are
reduced per user with one hash aggregation (partial aggregation keeps a
heavy account from landing in one task) before the single left join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeline.functions.columns import flag, right_closed_bins, safe_div, whole_days_between
from edgeline.functions.ordering import exact_quantiles

DEFAULT_AS_OF = "2026-07-01 00:00:00"
WIN_RATE_EDGES = [0.0, 0.3, 0.45, 0.55, 0.7, 1.0]
WIN_RATE_TIERS = ["low", "below_avg", "average", "above_avg", "high"]
RISK_LEVELS = ["low", "medium", "high"]


def ntz(ts: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else ts
    return F.lit(text).cast("timestamp_ntz")


def add_engagement(df: DataFrame, as_of: str = DEFAULT_AS_OF, dormant_days: int = 30) -> DataFrame:
    asof = ntz(as_of)
    out = df
    if "join_date" in df.columns:
        age = whole_days_between("join_date", asof)
        days = F.when(age == 0, F.lit(1)).otherwise(age)
        cols = {"account_age_days": age}
        if "total_entries" in df.columns:
            cols["entries_per_day"] = safe_div("total_entries", days)
        if "total_contests" in df.columns:
            cols["contests_per_day"] = safe_div("total_contests", days)
        out = out.withColumns(cols)
    if "last_active" in df.columns:
        since = whole_days_between("last_active", asof)
        out = out.withColumns({"days_since_active": since, "is_dormant": flag(since > dormant_days)})
    return out


def add_financials(df: DataFrame) -> DataFrame:
    cols: dict[str, Column] = {}
    if {"total_won", "total_wagered"} <= set(df.columns):
        cols["roi"] = safe_div(F.col("total_won") - F.col("total_wagered"), "total_wagered")
    if {"net_profit", "total_wagered"} <= set(df.columns):
        cols["profit_margin"] = safe_div("net_profit", "total_wagered")
    elif "roi" in cols:
        cols["profit_margin"] = cols["roi"]
    if {"avg_entry_fee", "total_wagered", "total_entries"} <= set(df.columns):
        e = F.when(F.col("total_entries") == 0, F.lit(1)).otherwise(F.col("total_entries"))
        cols["fee_to_wagered_ratio"] = safe_div("avg_entry_fee", safe_div("total_wagered", e))
    if "win_rate" in df.columns:
        cols["win_rate_tier"] = right_closed_bins("win_rate", WIN_RATE_EDGES, WIN_RATE_TIERS)
    return df.withColumns(cols)


def add_risk_rules(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``computed_risk_score`` from win rate, ROI, volume and entry rate; ``risk_level`` against the maximum."""
    out = df
    if "roi" not in out.columns:
        out = add_financials(out)
    if "entries_per_day" not in out.columns:
        out = add_engagement(out, as_of)
    p90 = exact_quantiles(out, ["total_wagered"], [0.9], names=["_wager_p90"]).agg(F.max("_wager_p90").alias("_wager_p90"))  # one row, also without wagers
    wr, roi, epd = F.col("win_rate"), F.col("roi"), F.col("entries_per_day")
    score = (
        F.when(wr > 0.65, 2).when(wr > 0.55, 1).otherwise(0)
        + F.when(roi > 0.15, 2).when(roi > 0.05, 1).otherwise(0)
        + F.when(F.col("total_wagered") > F.col("_wager_p90"), 2).otherwise(0)
        + F.when(epd > 10, 1).otherwise(0)
    ).cast("double")
    scored = out.crossJoin(p90).withColumn("computed_risk_score", score).drop("_wager_p90")
    top = scored.agg(F.max("computed_risk_score").alias("_max_score"))
    m = F.when(F.col("_max_score") == 0, F.lit(1.0)).otherwise(F.col("_max_score"))
    s = F.col("computed_risk_score")
    level = F.when(s <= m * 0.33, "low").when(s <= m * 0.66, "medium").otherwise("high")
    return scored.crossJoin(top).withColumn("risk_level", level).drop("_max_score")


def entry_stats(entries: DataFrame, by: str = "user_id", key: str | None = "entry_id") -> DataFrame:
    """Per user: score mean and sample std, payout max and mean, entry count, score consistency.

    Exact repeats are dropped first.  When rows equal in ``key`` are known to
    be copies, de-duplicating on ``key`` over the few needed columns gives the
    same rows with a much narrower shuffle; the per-user aggregation then
    combines map-side, so a heavy user never lands whole in one task.
    """
    if key and key in entries.columns:
        deduped = entries.select(key, by, "total_score", "payout").dropDuplicates([key])
    else:
        deduped = entries.distinct()
    stats = deduped.groupBy(by).agg(
        F.avg("total_score").alias("avg_score"),
        F.stddev_samp("total_score").alias("score_std"),
        F.max("payout").alias("max_payout"),
        F.avg("payout").alias("avg_payout"),
        F.count(F.lit(1)).alias("entry_count"),
    )
    ratio = F.lit(1.0) - safe_div("score_std", "avg_score")
    return stats.withColumn("score_consistency", F.coalesce(ratio, F.lit(1.0)))


def join_entry_stats(profiles: DataFrame, entries: DataFrame, by: str = "user_id") -> DataFrame:
    """Left join of every profile to its entry statistics; users without entries get nulls."""
    return profiles.join(entry_stats(entries, by), by, "left")


def user_features(profiles: DataFrame, entries: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Engagement, financials, win-rate tier, rule-based risk, then the optional entry statistics."""
    out = add_engagement(profiles, as_of).transform(add_financials)
    out = add_risk_rules(out, as_of)
    if entries is not None:
        out = join_entry_stats(out, entries)
    return out


def risk_inputs(requests: DataFrame) -> DataFrame:
    """The risk model's six inputs for users known only by ``total_entries``, ``win_rate``, ``total_wagered`` and ``roi``.

    Fewer entries than one count as one in the average fee. What depends on a null figure is null.
    """
    entries, wagered, roi = (F.col(c).cast("double") for c in ("total_entries", "total_wagered", "roi"))
    return requests.select(
        "user_id", entries.alias("total_entries"), F.col("win_rate").cast("double").alias("win_rate"),
        (wagered / F.when(entries < 1, 1.0).otherwise(entries)).alias("avg_entry_fee"), wagered.alias("total_wagered"),
        (wagered * (1 + roi)).alias("total_won"), (wagered * roi).alias("net_profit"))
