"""Statistical tests over grouped tables.

Each test first reduces the data to sufficient statistics with one grouped
aggregation (counts, means, sample and population variances), so the shuffle
carries a few numbers per group.  Tail probabilities are evaluated on those
rows by the pandas UDFs of ``functions.distributions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeline.functions.distributions import chi2_pvalue, f_pvalue, t_pvalue

ALPHA = 0.05


def _side_stats(value: Column, cond: Column, tag: str) -> list[Column]:
    v = F.when(cond, value)
    return [
        F.count(v).alias(f"n_{tag}"),
        F.avg(v).alias(f"mean_{tag}"),
        F.var_samp(v).alias(f"vs_{tag}"),
        F.var_pop(v).alias(f"vp_{tag}"),
    ]


def pooled_t(stats: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add pooled-variance t statistic, degrees of freedom, p-value and Cohen's d."""
    na, nb = F.col(f"n_{a}").cast("double"), F.col(f"n_{b}").cast("double")
    enough = (F.col(f"n_{a}") >= 2) & (F.col(f"n_{b}") >= 2)
    sp2 = ((na - 1) * F.col(f"vs_{a}") + (nb - 1) * F.col(f"vs_{b}")) / (na + nb - 2)
    diff = F.col(f"mean_{a}") - F.col(f"mean_{b}")
    t = F.when(enough & (sp2 > 0), diff / (F.sqrt(sp2) * F.sqrt(1.0 / na + 1.0 / nb)))
    d_den = F.sqrt((F.col(f"vp_{a}") + F.col(f"vp_{b}")) / 2.0)
    out = stats.withColumns(
        {
            "mean_diff": diff,
            "t_stat": t,
            "df": F.when(enough, F.col(f"n_{a}") + F.col(f"n_{b}") - 2).cast("bigint"),
            "cohens_d": F.when(enough & (d_den > 0), diff / d_den),
        }
    )
    return out.withColumn("p_value", t_pvalue(F.col("t_stat"), F.col("df").cast("double")))


def ttest_independent(df: DataFrame, value: str, group: str, a_label: str, b_label: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """Two-sided pooled-variance t-test of sample a against b, per ``by`` group."""
    v = F.col(value).cast("double")
    g = F.col(group)
    stats = df.where(g.isin(a_label, b_label)).groupBy(*by).agg(
        *_side_stats(v, g == a_label, "a"), *_side_stats(v, g == b_label, "b")
    )
    out = pooled_t(stats)
    return out.withColumn("significant", F.coalesce(F.col("p_value") < ALPHA, F.lit(False)))


def ttest_paired(df: DataFrame, a: str, b: str, by: Sequence[str] = (), min_pairs: int = 2) -> DataFrame:
    """Paired t-test on ``a - b`` per group: t on the differences with n - 1 degrees of freedom."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    d = F.col(a) - F.col(b)
    stats = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("mean_a"),
        F.avg(b).alias("mean_b"),
        F.avg(d).alias("_md"),
        F.stddev_samp(d).alias("_sd"),
        F.var_pop(a).alias("_vpa"),
        F.var_pop(b).alias("_vpb"),
    ).where(F.col("n") >= min_pairs)
    n = F.col("n").cast("double")
    d_den = F.sqrt((F.col("_vpa") + F.col("_vpb")) / 2.0)
    out = stats.withColumns(
        {
            "mean_diff": F.col("mean_a") - F.col("mean_b"),
            "t_stat": F.when(F.col("_sd") > 0, F.col("_md") / (F.col("_sd") / F.sqrt(n))),
            "df": (F.col("n") - 1).cast("bigint"),
            "cohens_d": F.when(d_den > 0, (F.col("mean_a") - F.col("mean_b")) / d_den),
        }
    )
    out = out.withColumn("p_value", t_pvalue(F.col("t_stat"), F.col("df").cast("double")))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < ALPHA, F.lit(False))).drop(
        "_md", "_sd", "_vpa", "_vpb"
    )


def chi_square(df: DataFrame, row: str, col: str) -> DataFrame:
    """Independence test on the full row-by-column grid (empty cells count 0), Yates at one dof."""
    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(
        F.count(F.lit(1)).alias("obs")
    )
    rows = cells.groupBy(row).agg(F.sum("obs").alias("_rt"))
    cols = cells.groupBy(col).agg(F.sum("obs").alias("_ct"))
    # the grid has (distinct rows) x (distinct columns) cells: category counts, not data rows
    grid = rows.crossJoin(cols).join(cells, [row, col], "left").fillna(0, subset=["obs"])
    dims = grid.agg(
        F.sum("obs").alias("n"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
    )
    g = grid.crossJoin(dims)
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    expected = F.col("_rt") * F.col("_ct") / F.col("n")
    dev = F.abs(F.col("obs") - expected)
    dev = F.when(dof == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    per = g.select("n", "_r", "_c", (dev * dev / expected).alias("_x"))
    agg = per.groupBy("n", "_r", "_c").agg(F.sum("_x").alias("_chi2"))
    dof_c = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("bigint")
    ok = dof_c > 0
    out = agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("_chi2")).alias("chi2"),
        dof_c.alias("dof"),
        F.when(ok, F.sqrt(F.col("_chi2") / (F.col("n") * (F.least(F.col("_r"), F.col("_c")) - 1)))).alias("cramers_v"),
    )
    has_dof = F.col("dof") > 0
    out = out.withColumn("p_value", F.when(has_dof, chi2_pvalue(F.col("chi2"), F.col("dof").cast("double"))))
    return out.select(
        "n", "chi2", "dof", "p_value", "cramers_v",
        F.when(has_dof, F.col("p_value") < ALPHA).alias("significant"),
    )


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA F test with eta squared, from per-group count, mean and sum of squares."""
    data = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    per = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_m"), (F.var_pop(value) * F.count(F.lit(1))).alias("_ss")
    )
    grand = per.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("_n").alias("n"),
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_gm"),
        F.sum("_ss").alias("_ssw"),
    )
    ssb = per.crossJoin(grand).groupBy("n_groups", "n", "_ssw").agg(
        F.sum(F.col("_n") * (F.col("_m") - F.col("_gm")) ** 2).alias("_ssb")
    )
    k, n = F.col("n_groups").cast("double"), F.col("n").cast("double")
    ok = (F.col("n_groups") >= 2) & (F.col("_ssw") > 0) & (F.col("n") > F.col("n_groups"))
    f = F.when(ok, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (n - k)))
    total = F.col("_ssb") + F.col("_ssw")
    out = ssb.select(
        F.col("n_groups").cast("bigint"),
        F.col("n").cast("bigint"),
        f.alias("f_stat"),
        F.when(total > 0, F.col("_ssb") / total).otherwise(F.lit(0.0)).alias("eta_squared"),
        (k - 1).alias("_d1"),
        (n - k).alias("_d2"),
    )
    out = out.withColumn("p_value", f_pvalue(F.col("f_stat"), F.col("_d1"), F.col("_d2")))
    return out.select(
        "n_groups", "n", "f_stat", "p_value", "eta_squared",
        F.coalesce(F.col("p_value") < ALPHA, F.lit(False)).alias("significant"),
    )


def normality(df: DataFrame, value: str, group: str, least: int = 3) -> DataFrame:
    """Jarque-Bera normality test of every group with at least ``least`` values, from the skewness and kurtosis of all of them.

    Groups whose values are all equal have no skewness, so everything but ``n`` is null for them.
    """
    moments = df.groupBy(group).agg(F.count(value).alias("n"), F.skewness(value).alias("skewness"), F.kurtosis(value).alias("kurtosis"))
    jb = F.col("n") / 6 * (F.col("skewness") ** 2 + F.col("kurtosis") ** 2 / 4)
    tested = moments.where(F.col("n") >= least).withColumn("jb_stat", jb).withColumn("p_value", F.exp(-F.col("jb_stat") / 2))
    return tested.withColumn("is_normal", F.col("p_value") > ALPHA)
