"""Automatic table profile: overview, numeric and categorical summaries, missing values,
correlations, distributions and outliers.

Per-column statistics run over a long ``(column_name, value)`` view grouped by
column, so one job serves every column.  Quantiles use the exact distributed
prefix sums; top values use ``row_number() <= 10`` per column, which Spark
pre-limits on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeline.functions.columns import (
    corrected_kurtosis,
    corrected_skewness,
    numeric_columns,
    pearson,
    string_columns,
    timestamp_columns,
)
from edgeline.functions.ordering import exact_quantiles, mode_value, to_long
from edgeline.operators.cleaning import numeric_fields


def overview(df: DataFrame) -> DataFrame:
    """Shape, column lists by kind and the number of exact duplicate rows, in one row."""
    counts = df.agg(F.count(F.lit(1)).alias("n_rows")).crossJoin(
        df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    )

    def names(cols):
        return F.array(*[F.lit(c) for c in cols]).cast("array<string>")

    return counts.select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        names(numeric_columns(df)).alias("numeric_columns"),
        names(string_columns(df)).alias("categorical_columns"),
        names(timestamp_columns(df, include_date=True)).alias("datetime_columns"),
        (F.col("n_rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def _moments(long: DataFrame) -> DataFrame:
    v = F.col("value")
    n = F.count(v)
    return long.groupBy("column_name").agg(
        n.alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    )


def _corrected(df: DataFrame) -> DataFrame:
    n = F.col("count").cast("double")
    const = F.col("_m2") == 0
    skew = F.when(n < 3, F.lit(None).cast("double")).when(const, F.lit(0.0)).otherwise(
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    )
    kurt = F.when(n < 4, F.lit(None).cast("double")).when(const, F.lit(0.0)).otherwise(
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return df.withColumns({"skewness": skew, "kurtosis": kurt}).drop("_m2", "_g1", "_g2")


def numeric_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max, corrected skewness and kurtosis, cv."""
    cols = numeric_fields(df)
    long = to_long(df, cols)
    moments = _corrected(_moments(long))
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], names=["q25", "q50", "q75"])
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "skewness", "kurtosis",
        F.try_divide(F.col("std"), F.col("mean")).alias("cv"),
    )


def categorical_summary(df: DataFrame, top: int = 10) -> DataFrame:
    """Top values per text column by count (ties by value), with distinct and null counts."""
    cols = string_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value")))
    ).where(F.col("rank") <= top)
    per_col = long.groupBy("column_name").agg(
        F.count_distinct("value").alias("n_distinct"), F.count_if(F.col("value").isNull()).alias("n_null")
    )
    return ranked.join(per_col, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", "n_distinct", "n_null"
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column with nulls: count and share; with table totals and complete rows."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~any_null).alias("complete_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_x{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_x{i}").alias("missing")) for i, c in enumerate(cols)])
    total = sum((F.col(f"_x{i}") for i in range(len(cols))), F.lit(0))
    out = stats.select(
        "_n", "complete_rows", total.alias("total_missing"), F.inline(rows)
    ).where(F.col("missing") > 0)
    return out.select(
        "column_name",
        "missing",
        (F.col("missing") * 100.0 / F.col("_n")).alias("missing_pct"),
        F.col("total_missing").cast("bigint"),
        "complete_rows",
        (F.col("complete_rows") * 100.0 / F.col("_n")).alias("complete_pct"),
    )


def correlations(df: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson r for every pair a before b of numeric columns (one aggregation)."""
    cols = numeric_fields(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, r double")
    aggs = []
    for k, (a, b) in enumerate(pairs):
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{k}"),
            F.regr_sxy(y, x).alias(f"xy{k}"),
            F.regr_sxx(y, x).alias(f"xx{k}"),
            F.regr_syy(y, x).alias(f"yy{k}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.when(F.col(f"n{k}") >= 2, pearson(F.col(f"xy{k}"), F.col(f"yy{k}"), F.col(f"xx{k}"))).alias("r"),
            )
            for k, (a, b) in enumerate(pairs)
        ]
    )
    return stats.select(F.inline(rows))


def high_correlations(df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs with ``|r| > threshold``, strongest first (ties in schema order)."""
    cols = numeric_fields(df)
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    strong = correlations(df).where(F.abs(F.col("r")) > threshold)
    w = Window.orderBy(F.desc(F.abs(F.col("r"))), pos[F.col("column_a")], pos[F.col("column_b")])
    # at most n(n-1)/2 rows, one per column pair
    return strong.withColumn("strength_rank", F.row_number().over(w).cast("int"))


def distribution_summary(df: DataFrame) -> DataFrame:
    """Mean, median, mode, std, corrected skewness and kurtosis, quartiles and IQR per numeric column."""
    cols = numeric_fields(df)
    long = to_long(df, cols)
    moments = _corrected(_moments(long))
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], names=["q25", "median", "q75"])
    mode = mode_value(long, ["column_name"])
    return (
        moments.join(q, "column_name", "left")
        .join(mode, "column_name", "left")
        .select(
            "column_name", "mean", "median", "mode", "std", "skewness", "kurtosis", "q25", "q75",
            (F.col("q75") - F.col("q25")).alias("iqr"),
        )
    )


def outlier_summary(df: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Columns with values strictly outside the IQR fences: count, share and fences."""
    cols = numeric_fields(df)
    q = exact_quantiles(df, cols, [0.25, 0.75], names=["q25", "q75"])
    fences = q.select(
        "column_name",
        (F.col("q25") - whisker * (F.col("q75") - F.col("q25"))).alias("lower"),
        (F.col("q75") + whisker * (F.col("q75") - F.col("q25"))).alias("upper"),
    )
    long = to_long(df, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    return (
        long.join(fences, "column_name")
        .groupBy("column_name", "lower", "upper")
        .agg(F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"), F.count(v).alias("_n"))
        .where(F.col("outliers") > 0)
        .select("column_name", "outliers", (F.col("outliers") * 100.0 / F.col("_n")).alias("outlier_pct"), "lower", "upper")
    )


def full_profile(df: DataFrame) -> DataFrame:
    """All seven sections as ``(section, column_name, metric, value)`` text rows."""
    src = df.persist()

    def melt(section: str, part: DataFrame, key: str | None) -> DataFrame:
        metrics = [c for c in part.columns if c != key]
        stacked = F.array(
            *[F.struct(F.lit(m).alias("metric"), F.to_json(F.struct(F.col(m).alias("v"))).alias("value")) for m in metrics]
        )
        keycol = F.col(key).cast("string") if key else F.lit(None).cast("string")
        return part.select(F.lit(section).alias("section"), keycol.alias("column_name"), F.inline(stacked))

    cat = categorical_summary(src).withColumn(
        "column_name", F.concat_ws("#", "column_name", F.col("rank").cast("string"))
    )
    parts = [
        melt("overview", overview(src), None),
        melt("numeric", numeric_summary(src), "column_name"),
        melt("categorical", cat, "column_name"),
        melt("missing", missing_summary(src), "column_name"),
        melt(
            "correlations",
            correlations(src).withColumn("column_name", F.concat_ws("|", "column_a", "column_b")),
            "column_name",
        ),
        melt("distributions", distribution_summary(src), "column_name"),
        melt("outliers", outlier_summary(src), "column_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "categorical_summary",
    "correlations",
    "corrected_kurtosis",
    "corrected_skewness",
    "distribution_summary",
    "full_profile",
    "high_correlations",
    "missing_summary",
    "numeric_summary",
    "outlier_summary",
    "overview",
]
