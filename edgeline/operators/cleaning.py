"""Generic table cleaning: dedupe, sparse columns, imputation, type inference, outlier filters.

Every statistic a step needs (null counts, medians, modes, quartiles, means)
is computed for all columns in one aggregation over a long
``(column_name, value)`` view, so the number of jobs does not grow with the
number of columns.  Fitted values come back as one small row and are joined
to the data as a single-row side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeline.functions.columns import NUMERIC_TYPES, number, string_columns
from edgeline.functions.ordering import exact_quantiles, mode_value, to_long


def numeric_fields(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns (no decimals, no booleans) in schema order."""
    kinds = NUMERIC_TYPES[:-1]
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def dedupe(df: DataFrame, subset: Sequence[str] | None = None, order: Sequence[Column | str] | None = None) -> DataFrame:
    """Drop exact repeats (nulls equal), or keep the first row per ``subset`` by ``order``."""
    if not subset:
        return df.distinct()
    if not order:
        raise ValueError("an ordering ending in a unique column is needed to pick the first row")
    w = Window.partitionBy(*subset).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def null_report(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """``(column_name, null_pct, kept)`` for every column in one aggregation; an empty table has no nulls."""
    n = F.count(F.lit(1))
    stats = df.agg(n.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_x{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.try_divide(F.col(f"_x{i}") * 100.0, "_n"), F.lit(0.0)).alias("null_pct"))
            for i, c in enumerate(df.columns)
        ]
    )
    return stats.select(F.inline(rows)).withColumn("kept", ~(F.col("null_pct") > threshold_pct))


def drop_sparse_columns(df: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Drop columns with strictly more than ``threshold_pct`` percent nulls (one small collect)."""
    report = null_report(df, threshold_pct).where(~F.col("kept")).select("column_name").collect()
    return df.drop(*[r[0] for r in report])


def numeric_fills(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """Fill value per column: median, mean, most_frequent (smallest on ties) or constant 0."""
    if not cols:
        return {}
    if strategy == "constant":
        return {c: 0.0 for c in cols}
    if strategy == "mean":
        row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    long = to_long(df, cols)
    if strategy == "median":
        q = exact_quantiles(df, cols, [0.5], names=["fill"])
    elif strategy == "most_frequent":
        q = mode_value(long, ["column_name"], out="fill")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    got = {r["column_name"]: r["fill"] for r in q.collect()}
    return {c: got.get(c) for c in cols}


def impute_numeric(
    df: DataFrame, strategy: str = "median", keep: Sequence[str] = (), as_double: bool = True
) -> DataFrame:
    """Fill nulls of numeric columns; ``keep`` columns pass unchanged.

    With ``as_double`` every filled column is returned as double, otherwise
    each keeps its own type.  A column with no value stays null.
    """
    cols = numeric_fields(df, exclude=keep)
    fills = numeric_fills(df, cols, strategy)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for c in cols:
        fill = fills[c]
        target = T.DoubleType() if as_double else types[c]
        value = F.col(c).cast(target)
        exprs[c] = value if fill is None else F.coalesce(value, F.lit(fill).cast(target))
    return df.withColumns(exprs)


def categorical_fills(df: DataFrame, cols: Sequence[str], missing: str = "unknown") -> dict[str, str]:
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.*")
    got = {r["column_name"]: r["mode"] for r in mode_value(long, ["column_name"]).collect()}
    return {c: got.get(c) if got.get(c) is not None else missing for c in cols}


def impute_categorical(df: DataFrame, cols: Sequence[str] | None = None, missing: str = "unknown") -> DataFrame:
    """Fill nulls of text columns with their most frequent value (smallest on ties) or ``missing``."""
    cols = list(cols) if cols is not None else string_columns(df)
    fills = categorical_fills(df, cols, missing)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills[c])) for c in cols})


def infer_text_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, inferred_type)``: bigint, double, timestamp or string, numbers tried first."""
    cols = list(cols) if cols is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        present = x.isNotNull()
        aggs += [
            F.count_if(present).alias(f"_n{i}"),
            F.count_if(present & x.try_cast("bigint").isNull()).alias(f"_i{i}"),
            F.count_if(present & number(x).isNull()).alias(f"_d{i}"),
            F.count_if(present & x.try_cast("timestamp_ntz").isNull()).alias(f"_t{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        kind = (
            F.when(F.col(f"_n{i}") == 0, F.lit("string"))
            .when(F.col(f"_i{i}") == 0, F.lit("bigint"))
            .when(F.col(f"_d{i}") == 0, F.lit("double"))
            .when(F.col(f"_t{i}") == 0, F.lit("timestamp"))
            .otherwise(F.lit("string"))
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type")))
    return stats.select(F.inline(F.array(*rows)))


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    casts = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}
    return df.withColumns({c: F.col(c).cast(casts[t]) for c, t in types.items() if c in df.columns})


def fix_types(df: DataFrame) -> DataFrame:
    """Cast every text column whose values all parse as numbers (else timestamps) to that type."""
    cols = string_columns(df)
    if not cols:
        return df
    found = {r[0]: r[1] for r in infer_text_types(df, cols).collect()}
    return apply_types(df, {c: t for c, t in found.items() if t != "string"})


def iqr_bounds(df: DataFrame, cols: Sequence[str], threshold: float = 1.5) -> DataFrame:
    """One row per column with ``lower``/``upper`` fences from exact quartiles."""
    q = exact_quantiles(df, cols, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name", "q1", "q3", (F.col("q1") - threshold * iqr).alias("lower"), (F.col("q3") + threshold * iqr).alias("upper")
    )


def _bounds_row(bounds: DataFrame, cols: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Pivot per-column bounds into one row of ``_lo_i``/``_hi_i`` columns."""
    return bounds.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col(lo))).alias(f"_lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.when(F.col("column_name") == c, F.col(hi))).alias(f"_hi{i}") for i, c in enumerate(cols)],
    )


def filter_outliers_iqr(df: DataFrame, threshold: float = 1.5, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with every numeric value inside the inclusive IQR fences; a null drops the row."""
    cols = list(cols) if cols is not None else numeric_fields(df)
    if not cols:
        return df
    row = _bounds_row(iqr_bounds(df, cols, threshold), cols, "lower", "upper")
    cond = F.lit(True)
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & (x >= F.col(f"_lo{i}")) & (x <= F.col(f"_hi{i}"))
    out = df.crossJoin(row).where(cond)
    return out.select(*df.columns)


def filter_outliers_zscore(df: DataFrame, threshold: float = 1.5, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with ``|z| < threshold`` on every non-constant numeric column; a null drops the row."""
    cols = list(cols) if cols is not None else numeric_fields(df)
    if not cols:
        return df
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    cond = F.lit(True)
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        s = F.col(f"_s{i}")
        inside = F.abs(x - F.col(f"_m{i}")) / s < threshold
        cond = cond & x.isNotNull() & ((F.coalesce(s, F.lit(0.0)) == 0) | inside)
    return df.crossJoin(stats).where(cond).select(*df.columns)


@dataclass
class CleanResult:
    data: DataFrame
    report: DataFrame


def clean(df: DataFrame, sparse_pct: float = 50.0, iqr_threshold: float = 1.5) -> CleanResult:
    """Dedupe, drop sparse columns, impute, fix types, then the IQR filter, in that order.

    Column names and types are kept.  The report is one row: initial and
    final rows and columns, and rows removed.
    """
    # every later step gathers its statistics from these rows, so keep them once
    step1 = dedupe(df).persist()
    step2 = drop_sparse_columns(step1, sparse_pct)
    step3 = impute_numeric(step2, "median", as_double=False)
    step3 = impute_categorical(step3)
    step4 = fix_types(step3)
    out = filter_outliers_iqr(step4, iqr_threshold)
    report = df.agg(F.count(F.lit(1)).alias("initial_rows")).crossJoin(
        out.agg(F.count(F.lit(1)).alias("final_rows"))
    ).select(
        "initial_rows",
        F.lit(len(df.columns)).alias("initial_columns"),
        "final_rows",
        F.lit(len(out.columns)).alias("final_columns"),
        (F.col("initial_rows") - F.col("final_rows")).alias("rows_removed"),
    )
    return CleanResult(out, report)
