"""Column expressions shared by the operators.

Every helper returns a ``Column`` so it stays inside whole-stage code
generation.  The helpers encode the numeric conventions the operators rely
on: missing values never compare true, division by zero gives null, and
clipping keeps null as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_columns(df: DataFrame, include_decimal: bool = True) -> list[str]:
    """Integer, floating (and decimal) columns in schema order; booleans excluded."""
    kinds = NUMERIC_TYPES if include_decimal else NUMERIC_TYPES[:-1]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def timestamp_columns(df: DataFrame, include_date: bool = False) -> list[str]:
    kinds = TIME_TYPES if include_date else TIME_TYPES[:2]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def number(text: str | Column) -> Column:
    """A text as a double, null unless it is a decimal number. A cast would also take ``NaN``, ``Infinity`` and ``7d``."""
    c = col_of(text)
    return F.when(F.trim(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, null when either side is null or ``den`` is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clip into ``[lo, hi]`` keeping null as null (``greatest`` would skip it)."""
    x = col_of(c)
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out.cast("double"))


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def implied_probability(odds: str | Column) -> Column:
    """Probability implied by American odds: 100/(o+100) for o>0, |o|/(|o|+100) otherwise."""
    o = col_of(odds).cast("double")
    return F.when(o > 0, F.try_divide(F.lit(100.0), o + 100.0)).otherwise(
        F.try_divide(F.abs(o), F.abs(o) + 100.0)
    )


def american_payout(odds: str | Column) -> Column:
    """Net payout per unit staked at American odds: o/100 for o>0, 100/|o| otherwise."""
    o = col_of(odds).cast("double")
    return F.when(o > 0, o / 100.0).otherwise(F.try_divide(F.lit(100.0), F.abs(o)))


def right_closed_bins(x: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``x``.

    Values at or below the lowest edge, above the highest edge, or null give null.
    """
    v = col_of(x)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(None).cast("string"))


def whole_days_between(start: str | Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def corrected_skewness(n: Column, m2: Column, m3: Column) -> Column:
    """Bias-corrected sample skewness from count and central moment sums.

    ``m2``, ``m3`` are population central moments (sums divided by n).  Gives 0
    for a constant column and null when n < 3.
    """
    g1 = F.try_divide(m3, F.pow(m2, 1.5))
    adj = F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(g1 * adj)
    )


def corrected_kurtosis(n: Column, m2: Column, m4: Column) -> Column:
    """Bias-corrected excess kurtosis; 0 for a constant column, null when n < 4."""
    g2 = F.try_divide(m4, m2 * m2) - 3.0
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(m2 == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Correlation from co-moment sums; null when either side is constant."""
    den = F.sqrt(sxx * syy)
    return F.when(den > 0, sxy / den).otherwise(F.lit(None).cast("double"))


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
