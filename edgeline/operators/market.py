"""Betting-market features and bet evaluation.

Everything here is a row-wise projection, so it runs unchanged on batch
tables and on streams and fuses into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeline.functions.columns import american_payout, clip, flag, implied_probability, safe_div

EV_EPSILON = 1e-12
BET_EV_THRESHOLD = 0.02


def add_line_movement(df: DataFrame, significant: float = 0.05) -> DataFrame:
    if not {"opening_line", "closing_line"} <= set(df.columns):
        return df
    move = F.col("closing_line") - F.col("opening_line")
    pct = safe_div(move, F.abs(F.col("opening_line")))
    return df.withColumns(
        {
            "line_movement": move,
            "line_movement_pct": pct,
            "line_moved_direction": F.signum(pct),
            "significant_move": flag(F.abs(pct) > significant),
        }
    )


def add_implied_probability(df: DataFrame) -> DataFrame:
    out = df
    if "closing_odds" in df.columns:
        out = out.withColumn("implied_probability", clip(implied_probability("closing_odds"), 0.0, 1.0))
    if "opening_odds" in df.columns:
        out = out.withColumn("opening_implied_prob", implied_probability("opening_odds"))
    return out


def add_expected_value(df: DataFrame, probability: str = "implied_probability", odds: str = "closing_odds") -> DataFrame:
    """EV of a unit stake at ``odds`` given ``probability``; ``ev_positive`` above 1e-12.

    With the probability implied by the same odds the EV is zero up to
    rounding, which is why the flag needs a tolerance; pass a model's
    probability column to get a meaningful value.
    """
    if not {probability, odds} <= set(df.columns):
        return df
    p = F.col(probability)
    ev = p * american_payout(odds) - (F.lit(1.0) - p)
    return df.withColumns({"expected_value": ev, "ev_positive": flag(ev > EV_EPSILON)})


def add_closing_line_value(df: DataFrame) -> DataFrame:
    """``clv`` = opening minus closing implied probability (positive means the price shortened)."""
    if not {"opening_implied_prob", "implied_probability"} <= set(df.columns):
        return df
    clv = F.col("opening_implied_prob") - F.col("implied_probability")
    return df.withColumns(
        {"clv": clv, "clv_pct": safe_div(clv, "opening_implied_prob"), "beat_closing_line": flag(clv > 0)}
    )


def add_market_efficiency(df: DataFrame) -> DataFrame:
    if not {"implied_probability", "result"} <= set(df.columns):
        return df
    p = F.col("implied_probability")
    y = F.col("result")
    return df.withColumns(
        {
            "prediction_correct": flag((p > 0.5) == (y == 1)),
            "calibration_error": F.abs(p - y.cast("double")),
        }
    )


MARKET_FEATURE_COLUMNS = [
    "line_movement",
    "line_movement_pct",
    "line_moved_direction",
    "significant_move",
    "implied_probability",
    "opening_implied_prob",
    "expected_value",
    "ev_positive",
    "clv",
    "clv_pct",
    "beat_closing_line",
    "prediction_correct",
    "calibration_error",
]


def market_features(df: DataFrame) -> DataFrame:
    """All market features, in order; a step whose inputs are absent is skipped."""
    return (
        df.transform(add_line_movement)
        .transform(add_implied_probability)
        .transform(add_expected_value)
        .transform(add_closing_line_value)
        .transform(add_market_efficiency)
    )


def split_valid_bets(slips: DataFrame, odds: str = "odds", prob: str = "estimated_probability"):
    """``(valid, rejects)``: rejects carry a ``reason`` column."""
    o, p = F.col(odds), F.col(prob)
    reason = (
        F.when(o.isNull(), F.lit("odds missing"))
        .when(o == 0, F.lit("odds are zero"))
        .when(p.isNull(), F.lit("probability missing"))
        .when((p < 0) | (p > 1), F.lit("probability outside [0, 1]"))
    )
    tagged = slips.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def evaluate_bets(valid: DataFrame, odds: str = "odds", prob: str = "estimated_probability") -> DataFrame:
    """Implied probability, EV and edge at the bettor's estimate, with two verdicts."""
    p = F.col(prob)
    implied = implied_probability(odds)
    ev = p * american_payout(odds) - (F.lit(1.0) - p)
    return valid.withColumns(
        {
            "implied_probability": implied,
            "expected_value": ev,
            "edge": p - implied,
        }
    ).withColumns(
        {
            "recommendation": F.when(F.col("expected_value") > BET_EV_THRESHOLD, "Bet").otherwise("Pass"),
            "verdict": F.when(F.col("expected_value") > BET_EV_THRESHOLD, "Bet")
            .when(F.col("expected_value") > 0, "Marginal")
            .otherwise("Pass"),
        }
    )


def bet_sensitivity(valid: DataFrame, steps: int = 50, spread: float = 0.2, odds: str = "odds",
                    prob: str = "estimated_probability") -> DataFrame:
    """EV at ``steps`` even probabilities between ``max(0.01, p - spread)`` and ``min(0.99, p + spread)``."""
    p = F.col(prob)
    lo = F.when(p - spread > 0.01, p - spread).otherwise(F.lit(0.01))
    hi = F.when(p + spread < 0.99, p + spread).otherwise(F.lit(0.99))
    grid = valid.select(
        "bet_id",
        american_payout(odds).alias("_payout"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"),
    )
    prob_k = F.col("_lo") + F.col("step") * (F.col("_hi") - F.col("_lo")) / F.lit(float(steps - 1))
    return grid.withColumn("probability", prob_k).select(
        "bet_id",
        F.col("step").cast("int").alias("step"),
        "probability",
        (F.col("probability") * F.col("_payout") - (F.lit(1.0) - F.col("probability"))).alias("expected_value"),
    )
