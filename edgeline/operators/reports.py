"""Report queries: top-k lists, facets, histograms, box statistics, value counts, table summaries.

Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a small merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeline.functions.columns import numeric_columns, string_columns
from edgeline.functions.ordering import exact_quantiles


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (which must end in a unique key), numbered from 1."""
    head = df.orderBy(*order).limit(k)
    # the window runs over at most k rows
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins over [min, max], the last closed; empty bins included."""
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / bins
    )
    raw = F.floor((F.col("v") - F.col("lo")) / F.col("width"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
    counts = vals.crossJoin(rng).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def box_stats(df: DataFrame, group: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers at the most extreme values inside the fences, outlier count."""
    vals = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    q = exact_quantiles(vals, [value], [0.25, 0.5, 0.75], by=[group], names=["q1", "median", "q3"]).drop(
        "column_name"
    )
    fenced = q.withColumns(
        {
            "_lo": F.col("q1") - whisker * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + whisker * (F.col("q3") - F.col("q1")),
        }
    )
    v = F.col(value)
    # values outside [whisker_low, whisker_high] are exactly those outside the fences
    return (
        vals.join(fenced, group)
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
            F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
        )
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count, share and rank (count descending, value ascending) of each non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    # ranked over the distinct values only
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("value")))
    return counts.select(
        "value", "count", (F.col("count") / total).alias("share"), rank.cast("int").alias("rank")
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 10, side: str = "last", columns: Sequence[str] = ()) -> DataFrame:
    """First or last ``n`` rows by ``order``, numbered from 1 in ascending order."""
    if side not in ("first", "last"):
        raise ValueError("side must be 'first' or 'last'")
    asc = [F.asc(c) for c in order]
    pick = df.orderBy(*(asc if side == "first" else [F.desc(c) for c in order])).limit(n)
    cols = list(columns) or df.columns
    return pick.select(F.row_number().over(Window.orderBy(*asc)).cast("int").alias("position"), *cols)


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns and counts of numeric and text columns of one table."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType,
                                                                           T.LongType, T.FloatType, T.DoubleType,
                                                                           T.DecimalType))]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("dataset"),
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(len(numeric)).alias("numeric_columns"),
        F.lit(len(string_columns(df))).alias("categorical_columns"),
    )


def table_quality(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns, share of null cells and exact duplicate rows of one table."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), nulls.alias("_nulls"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    ncols = len(df.columns)
    return stats.crossJoin(distinct).select(
        F.lit(name).alias("dataset"),
        "n_rows",
        F.lit(ncols).alias("n_columns"),
        F.try_divide(F.col("_nulls") * 100.0, F.col("n_rows") * ncols).alias("missing_pct"),
        (F.col("n_rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


__all__ = [
    "box_stats",
    "equal_width_histogram",
    "numeric_columns",
    "preview",
    "table_quality",
    "table_shape",
    "top_k",
    "value_counts",
]
