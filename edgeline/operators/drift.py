"""Drift detection: population stability index, two-sample KS test, reports over many
columns, and metric degradation against a trailing history.

Baseline decile edges are exact quantiles computed once (a handful of
numbers per column) and applied to the data as a bin expression; bin counts
and ECDF prefix sums are grouped aggregations over all columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from edgeline.functions.ordering import exact_quantiles_long, quantiles_of, running_totals, to_long

SHARE_FLOOR = 0.001
DECILES = [i / 10 for i in range(11)]


def psi_status(psi: Column) -> Column:
    return F.when(psi < 0.1, "No drift").when(psi < 0.25, "Moderate drift").otherwise("Significant drift")


def baseline_edges(reference_long: DataFrame, keys: Sequence[str], n_bins: int = 10) -> dict[tuple, list[float]]:
    """Distinct baseline quantiles at 0, 1/n_bins, ..., 1 per key, collected (n_bins + 1 values per key)."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles_long(reference_long, keys, probs).collect()
    edges: dict[tuple, list[float]] = {}
    for r in q:
        edges.setdefault(tuple(r[k] for k in keys), []).append(r["q"])
    return {k: sorted(set(v)) for k, v in edges.items()}


def bin_index(value: Column, edges: list[float]) -> Column:
    """Index of the bin ``[a, b)`` (last closed) holding ``value``; null outside the edges."""
    if len(edges) < 2:
        return F.lit(None).cast("int")
    expr = F.when(value == F.lit(edges[-1]), F.lit(len(edges) - 2))
    for i in range(len(edges) - 1):
        expr = expr.when((value >= F.lit(edges[i])) & (value < F.lit(edges[i + 1])), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def psi_from_shares(ref: list[int], cur: list[int], n_ref: int, n_cur: int) -> float:
    total = 0.0
    for r, c in zip(ref, cur):
        rs = max(r / n_ref, SHARE_FLOOR) if n_ref else SHARE_FLOOR
        cs = max(c / n_cur, SHARE_FLOOR) if n_cur else SHARE_FLOOR
        total += (cs - rs) * math.log(cs / rs)
    return total


def psi_table(long: DataFrame, keys: Sequence[str], side: str = "side", n_bins: int = 10) -> DataFrame:
    """PSI per key from a long ``(keys..., side, value)`` table; side is 'reference' or 'current'.

    Returns ``keys..., n_reference, n_current, psi, out_of_range_share``.
    """
    keys = list(keys)
    spark = long.sparkSession
    data = long.where(F.col("value").isNotNull())
    ref = data.where(F.col(side) == "reference")
    edges = baseline_edges(ref, keys, n_bins)
    if keys:
        entries = []
        for k, e in edges.items():
            cond = F.lit(True)
            for name, val in zip(keys, k):
                cond = cond & (F.col(name) == F.lit(val))
            entries.append((cond, bin_index(F.col("value"), e)))
        b = F.lit(None).cast("int")
        for cond, expr in reversed(entries):
            b = F.when(cond, expr).otherwise(b)
    else:
        b = bin_index(F.col("value"), edges.get((), []))
    counts = data.groupBy(*keys, side, b.alias("bin")).agg(F.count(F.lit(1)).alias("cnt")).collect()
    # one row per key, side and bin: at most keys x 2 x (n_bins + 1) rows
    acc: dict[tuple, dict] = {}
    for r in counts:
        k = tuple(r[x] for x in keys)
        d = acc.setdefault(k, {"reference": {}, "current": {}})
        d[r[side]][r["bin"]] = d[r[side]].get(r["bin"], 0) + r["cnt"]
    rows = []
    for k, d in acc.items():
        e = edges.get(k, [])
        nb = max(len(e) - 1, 0)
        n_ref = sum(d["reference"].values())
        n_cur = sum(d["current"].values())
        if nb == 0 or n_ref == 0:
            psi = 0.0
        else:
            psi = psi_from_shares(
                [d["reference"].get(i, 0) for i in range(nb)], [d["current"].get(i, 0) for i in range(nb)], n_ref, n_cur
            )
        oor = d["current"].get(None, 0) / n_cur if n_cur else None
        rows.append((*k, n_ref, n_cur, psi, oor))
    schema = (
        long.select(*keys).schema.add("n_reference", LongType()).add("n_current", LongType())
        .add("psi", DoubleType()).add("out_of_range_share", DoubleType())
    )
    return spark.createDataFrame(rows, schema)


def kolmogorov(x: Column) -> Column:
    """Probability that the Kolmogorov distribution exceeds ``x``.

    The series 2 exp(-2 x²) - 2 exp(-8 x²) + ... needs few terms for a large ``x``, and its transformed one for a small ``x``.
    """
    large = sum(((-1) ** (j - 1) * 2 * F.exp(-2 * j * j * x * x) for j in range(1, 7)), F.lit(0.0))
    below = sum((F.exp(-((2 * j - 1) ** 2) * math.pi**2 / 8 / (x * x)) for j in range(1, 7)), F.lit(0.0))
    return F.when(x <= 0, 1.0).when(x < 1, 1 - math.sqrt(2 * math.pi) / x * below).otherwise(large)


def compare_sides(long: DataFrame) -> DataFrame:
    """PSI and Kolmogorov-Smirnov test of each column of a ``(column_name, side, value)`` table, with values on both sides.

    Running totals of both sides over the distinct values give the distribution functions, the baseline's deciles, and the
    counts between them.
    """
    sides = {"r": "reference", "c": "current"}
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(*[F.count_if(F.col("side") == s).alias(w) for w, s in sides.items()])
    totals = running_totals(counts, ["column_name"], "value", list(sides)).where("n_r > 0 and n_c > 0")
    gap = F.abs((F.col("below_r") + F.col("r")) / F.col("n_r") - (F.col("below_c") + F.col("c")) / F.col("n_c"))
    tests = totals.groupBy("column_name").agg(F.max("n_r").alias("n_reference"), F.max("n_c").alias("n_current"), F.max(gap).alias("ks_stat"))

    baseline = totals.where("r > 0").select("column_name", "value", F.col("r").alias("cnt"), F.col("below_r").alias("below"), F.col("n_r").alias("n"))
    edges = quantiles_of(baseline, ["column_name"], DECILES).groupBy("column_name").agg(F.array_sort(F.collect_set("q")).alias("edges"))
    last = F.size("edges") - 1
    found = totals.join(edges, "column_name").withColumn("at", F.size(F.filter("edges", lambda e: e <= F.col("value"))) - 1)
    binned = found.where((F.col("at") >= 0) & (F.col("value") <= F.col("edges")[last])).groupBy("column_name", F.least("at", last - 1).alias("at")).agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    bins = edges.where(last > 0).select("column_name", F.explode(F.sequence(F.lit(0), last - 1)).alias("at"))
    shares = bins.join(binned, ["column_name", "at"], "left").join(tests, "column_name")
    r, c = (F.greatest(F.coalesce(F.col(w), F.lit(0)) / F.col(n), F.lit(SHARE_FLOOR)) for w, n in (("r", "n_reference"), ("c", "n_current")))
    psi = shares.groupBy("column_name").agg(F.sum((c - r) * F.ln(c / r)).alias("psi"))
    n1, n2 = F.col("n_reference").cast("double"), F.col("n_current").cast("double")
    return tests.join(psi, "column_name", "left").select(
        "column_name", "n_reference", "n_current", F.coalesce("psi", F.lit(0.0)).alias("psi"), "ks_stat",
        kolmogorov(F.col("ks_stat") * F.sqrt(n1 * n2 / (n1 + n2))).alias("ks_p_value"))


def split_sides(df: DataFrame, ts: str, cutoff: str) -> Column:
    return F.when(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"), "reference").otherwise("current")


def drift_report(df: DataFrame, columns: Sequence[str], ts: str, cutoff: str) -> DataFrame:
    """PSI and KS test of each of ``columns`` before and from ``cutoff``; a column drifts on PSI >= 0.1 or KS p < 0.05.

    Columns that are absent, or have no values on one side, give no row.
    """
    present = [c for c in columns if c in df.columns]
    long = to_long(df.withColumn("side", split_sides(df, ts, cutoff)), present, by=["side"])
    drifted = (F.col("psi") >= 0.1) | (F.col("ks_p_value") < 0.05)
    found = compare_sides(long).withColumn("drifted", drifted)
    n_drifted = F.count_if("drifted").over(Window.partitionBy())  # one row for each column
    return found.select(
        "column_name", "n_reference", "n_current", "psi", psi_status(F.col("psi")).alias("status"), "ks_stat", "ks_p_value",
        "drifted", n_drifted.cast("int").alias("n_drifted"), (n_drifted > 0).alias("overall_drift"))


def performance_drift(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], window: int = 10,
                      z_threshold: float = -2.0) -> DataFrame:
    """z of each value against the previous ``window`` values of its series (population std)."""
    data = df.where(F.col(value).isNotNull())
    hist = Window.partitionBy(*by).orderBy(*order).rowsBetween(-window, -1)
    out = data.withColumns(
        {
            "_h": F.count(value).over(hist),
            "historical_mean": F.avg(value).over(hist),
            "historical_std": F.stddev_pop(value).over(hist),
        }
    )
    z = F.when(F.col("_h") == 0, F.lit(None).cast("double")).when(F.col("historical_std") == 0, F.lit(0.0)).otherwise(
        (F.col(value) - F.col("historical_mean")) / F.col("historical_std")
    )
    return out.withColumn("z_score", z).withColumn(
        "degraded", F.coalesce(F.col("z_score") < z_threshold, F.lit(False))
    ).drop("_h")
