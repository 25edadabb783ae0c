"""Exact order statistics that stay distributed.

``Window.orderBy`` without a partition key sorts everything in one task, and ``percentile`` keeps every distinct value of a
group in one buffer. The helpers here avoid both: values are first reduced to ``(key, value, count)`` rows, which Spark splits
into ranges. Sums inside each range, shifted by those of the ranges before, give exact positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from edgeline.sources.tables import fresh_path


def to_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Stack ``cols`` into ``(by..., column_name, value double)`` rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(*by, F.explode(pairs).alias("_kv")).select(*by, "_kv.column_name", "_kv.value")


def distinct_counts(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """``(keys..., value, cnt)`` over non-null values; partial aggregation before the shuffle."""
    return long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def running_totals(counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """Add for each weight ``w`` its total ``below_w`` over smaller values of the key, and ``n_w`` over all of them.

    ``counts`` has one row per ``(keys..., value)``. Spark splits these rows into ranges of about the same size, as many as it
    finds fit for their number. Totals are summed inside each range and shifted by those of the ranges before it, which are one
    row for each range and key. The ranges are written to the shared folder, so that every part of the plan sees the same ones.
    """
    spark, keys = counts.sparkSession, list(keys)
    path = fresh_path(spark, "ranges")
    counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.schema(counts.schema.add("_range", IntegerType())).parquet(path)
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)

    def earlier(w: str, order: Window) -> Column:
        return F.coalesce(F.sum(w).over(order), F.lit(0))

    sums = ranges.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_range").agg(*[F.sum(w).alias(w) for w in weights])
    of_key = [f"_k{i}" for i in range(len(keys))]
    before = Window.partitionBy(*of_key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*of_key, F.col("_range").alias("_r"), *[earlier(w, before).alias(f"_before_{w}") for w in weights],
                          *[F.sum(w).over(Window.partitionBy(*of_key)).cast("bigint").alias(f"n_{w}") for w in weights])
    same = [F.col("_range") == F.col("_r"), *[F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]]
    local = ranges.withColumns({f"_within_{w}": earlier(w, within) for w in weights})
    found = local.join(F.broadcast(offsets), same)
    found = found.withColumns({f"below_{w}": (F.col(f"_within_{w}") + F.col(f"_before_{w}")).cast("bigint") for w in weights})
    return found.select(*counts.columns, *[c for w in weights for c in (f"below_{w}", f"n_{w}")])


def prefix_counts(counts: DataFrame, keys: Sequence[str], value: str = "value", weight: str = "cnt") -> DataFrame:
    """Add ``below`` (weight of smaller values within the key) and ``n`` (key total); see ``running_totals``."""
    return running_totals(counts, keys, value, [weight]).withColumnsRenamed({f"below_{weight}": "below", f"n_{weight}": "n"})


def exact_quantiles_long(
    long: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
) -> DataFrame:
    """Linearly interpolated quantiles ``(keys..., p, q)`` of ``value`` per key, see ``quantiles_of``."""
    return quantiles_of(prefix_counts(distinct_counts(long, keys, value), keys, value), keys, probs, value)


def quantiles_of(totals: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Linearly interpolated quantiles ``(keys..., p, q)`` from a table with ``cnt``, ``below`` and ``n``.

    Matches numpy/pandas ``linear``: with n values sorted, h = (n - 1) p and
    q = x[floor h] + (h - floor h) (x[ceil h] - x[floor h]).
    """
    keys = list(keys)
    plist = F.array(*[F.lit(float(p)) for p in probs])
    marks = F.transform(
        plist,
        lambda p: F.struct(
            p.alias("p"),
            ((F.col("n") - 1) * p).alias("h"),
            F.floor((F.col("n") - 1) * p).alias("lo"),
            F.ceil((F.col("n") - 1) * p).alias("hi"),
        ),
    )

    def inside(r: Column) -> Column:
        return (r >= F.col("below")) & (r < F.col("below") + F.col("cnt"))

    hits = totals.select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        F.explode(F.filter(marks, lambda m: inside(m["lo"]) | inside(m["hi"]))).alias("_m"),
        "below",
        "cnt",
    )
    return (
        hits.groupBy(*keys, F.col("_m.p").alias("p"))
        .agg(
            F.max(F.when(inside(F.col("_m.lo")), F.col("_v"))).alias("_vlo"),
            F.max(F.when(inside(F.col("_m.hi")), F.col("_v"))).alias("_vhi"),
            F.max(F.col("_m.h") - F.col("_m.lo")).alias("_frac"),
        )
        .select(*keys, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q"))
    )


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``(by..., column_name)`` with one quantile column per probability."""
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    keys = [*by, "column_name"]
    q = exact_quantiles_long(to_long(df, cols, by), keys, probs)
    return q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(nm) for p, nm in zip(probs, names)]
    )


def percent_rank_average(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    out: str = "pct_rank",
) -> DataFrame:
    """Tie-averaged percentile rank ``(below + (ties + 1) / 2) / n`` added to every row.

    ``by`` must be a low-cardinality grouping (a handful of positions, say);
    the null group is its own group.  Null values keep a null rank.
    """
    keys = list(by)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    grouped = counts
    gkeys = keys
    if keys:
        # null-safe grouping key so a null group ranks among itself
        grouped = counts.withColumn("_g", F.to_json(F.struct(*keys)))
        gkeys = ["_g"]
    pref = prefix_counts(grouped, gkeys, value_col, "cnt")
    ranked = pref.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(value_col).alias("_v"),
        ((F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("n")).alias(out),
    )
    cond = [F.col(value_col) == F.col("_v")] + [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(ranked, cond, "left").drop("_v", *[f"_k{i}" for i in range(len(keys))])


def mode_value(long: DataFrame, keys: Sequence[str], value: str = "value", out: str = "mode") -> DataFrame:
    """Most frequent non-null value per key, the smallest on a tie, in two aggregations."""
    counts = distinct_counts(long, keys, value)
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("cnt")).alias("nc"), F.col(value).alias("v"))).alias(out)
    )


def dense_codes(df: DataFrame, value_col: str, out: str = "code") -> DataFrame:
    """0-based position of each distinct ``value_col`` in sorted order (strings allowed); nulls have no code."""
    distinct = df.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct().withColumn("cnt", F.lit(1))
    codes = prefix_counts(distinct, [], "_v").select("_v", F.col("below").cast("int").alias(out))
    return df.join(codes, F.col(value_col) == F.col("_v"), "left").drop("_v")


def percent_ranks(df: DataFrame, value_col: str, groupings: dict[str, Sequence[str]]) -> DataFrame:
    """Several tie-averaged percentile ranks of one value in one prefix-sum pass.

    ``groupings`` maps each output column to its grouping columns (empty for
    the whole table).  The value is stacked once per grouping, counted per
    distinct (grouping, group, value), and ranked by a single bucketed prefix
    sum; each output is then joined back on its group and value.
    """
    items = list(groupings.items())

    def group_key(cols: Sequence[str]) -> Column:
        return F.to_json(F.struct(*[F.col(c) for c in cols])) if cols else F.lit("")

    stacked = F.array(*[F.struct(F.lit(i).alias("_w"), group_key(cols).alias("_g")) for i, (_, cols) in enumerate(items)])
    base = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias("_v"), F.explode(stacked).alias("_k"))
    counts = base.select("_k._w", "_k._g", "_v").groupBy("_w", "_g", "_v").agg(F.count(F.lit(1)).alias("cnt"))
    pref = prefix_counts(counts, ["_w", "_g"], "_v", "cnt")
    ranked = pref.select("_w", "_g", "_v", ((F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("n")).alias("_rank"))
    out = df
    for i, (name, cols) in enumerate(items):
        r = ranked.where(F.col("_w") == i).select(
            F.col("_g").alias("_rg"), F.col("_v").alias("_rv"), F.col("_rank").alias(name))
        out = out.withColumn("_gk", group_key(cols)).join(
            r, (F.col(value_col) == F.col("_rv")) & (F.col("_gk") == F.col("_rg")), "left"
        ).drop("_gk", "_rg", "_rv")
    return out


def column_percent_ranks(df: DataFrame, cols: Sequence[str], suffix: str = "_pct_rank") -> DataFrame:
    """Tie-averaged percentile rank of each of ``cols`` within its own column, in one prefix-sum pass."""
    counts = distinct_counts(to_long(df, cols), ["column_name"])
    pref = prefix_counts(counts, ["column_name"], "value", "cnt")
    ranked = pref.select("column_name", "value", ((F.col("below") + (F.col("cnt") + 1) / 2.0) / F.col("n")).alias("_rank"))
    out = df
    for c in cols:
        r = ranked.where(F.col("column_name") == c).select(F.col("value").alias("_rv"), F.col("_rank").alias(f"{c}{suffix}"))
        out = out.join(r, F.col(c).cast("double") == F.col("_rv"), "left").drop("_rv")
    return out
