"""Tail probabilities against published values; test statistics against NumPy on the tables."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from edgeline.functions import distributions as D
from edgeline.operators.bootstrap import bootstrap_ci
from edgeline.operators.drift import drift_report, kolmogorov
from edgeline.operators.stats import normality
from edgeline.plans import analysis_jobs as AJ
from edgeline.plans import monitoring_jobs as MO


def test_tail_probabilities():
    assert D.t_two_sided(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert D.f_upper(3.0, 2, 10) == pytest.approx(0.095367, abs=1e-6)
    assert D.chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert D.chi2_upper(10.0, 4) == pytest.approx(0.040428, abs=1e-6)


def test_ttest_independent_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "players.parquet")).to_pandas()
    a = t.loc[(t.position == "PG") & t.fantasy_points.notna(), "fantasy_points"].to_numpy()
    b = t.loc[(t.position == "C") & t.fantasy_points.notna(), "fantasy_points"].to_numpy()
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    want = (a.mean() - b.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    row = AJ.ttest_independent(spark, sf01).first()
    assert row.t_stat == pytest.approx(want, rel=1e-9)
    assert row.df == len(a) + len(b) - 2
    assert row.p_value == pytest.approx(D.t_two_sided(want, len(a) + len(b) - 2), rel=1e-9)


def test_anova_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "players.parquet")).to_pandas()
    t = t[t.position.notna() & t.fantasy_points.notna()]
    groups = [g.fantasy_points.to_numpy() for _, g in t.groupby("position")]
    allv = np.concatenate(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(allv)
    row = AJ.anova(spark, sf01).first()
    assert row.f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    assert row.eta_squared == pytest.approx(ssb / (ssb + ssw), rel=1e-9)


def test_bootstrap_within_contract_bounds(spark, sf001):
    rows = AJ.bootstrap_ci(spark, sf001, replicates=2000).collect()
    e = pq.read_table(os.path.join(sf001, "user_entries.parquet")).to_pandas().drop_duplicates()
    c = pq.read_table(os.path.join(sf001, "contests.parquet")).to_pandas()[["contest_id", "sport"]]
    m = e[e.total_score.notna()].merge(c, on="contest_id")
    for r in rows:
        v = m.loc[m.sport == r.sport, "total_score"].to_numpy()
        se = v.std(ddof=1) / np.sqrt(len(v))
        assert r.point_estimate == pytest.approx(v.mean(), rel=1e-12)
        assert abs(r.std_error - se) <= 0.15 * se
        assert abs(r.ci_low - (v.mean() - 1.96 * se)) <= 0.5 * r.std_error
        assert abs(r.ci_high - (v.mean() + 1.96 * se)) <= 0.5 * r.std_error


@pytest.mark.parametrize("statistic", ["mean", "median", "std"])
def test_bootstrap_of_repeated_values(spark, statistic):
    """Intervals agree with plain resampling, whatever the partitions; a group of nulls has no row."""
    pick = np.random.default_rng(1)
    values = np.round(pick.gamma(2, 3, size=400), 1)
    rows = [("a", float(v)) for v in values] + [(None, 2.0)] * 5 + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    results = [{r.g: tuple(r)[1:] for r in bootstrap_ci(df.repartition(n), "v", ["g"], statistic, 1000).collect()} for n in (1, 7)]
    assert set(results[0]) == {"a", None} and all(results[0][g] == pytest.approx(results[1][g], rel=1e-12) for g in results[0])
    n, point, error, low, high = results[0]["a"]
    of = getattr(np, statistic)
    again = of(pick.choice(values, (4000, len(values))), axis=1)
    assert (n, point) == (400, pytest.approx(of(values)))
    assert error == pytest.approx(again.std(), rel=0.15)
    assert (low, high) == pytest.approx(np.quantile(again, [0.025, 0.975]), abs=0.5 * error)


def _stakes(d):
    t = pq.read_table(os.path.join(d, "bet_slips.parquet")).to_pandas()
    t = t[t.stake.notna()]
    cut = np.datetime64("2026-01-01T00:00:00")
    return t.loc[t.placed_at < cut, "stake"].to_numpy(), t.loc[t.placed_at >= cut, "stake"].to_numpy()


def test_psi_matches_numpy(spark, sf01):
    ref, cur = _stakes(sf01)
    edges = np.unique(np.quantile(ref, np.linspace(0, 1, 11)))

    def shares(x):
        idx = np.searchsorted(edges, x, side="right") - 1
        idx[x == edges[-1]] = len(edges) - 2
        inside = (x >= edges[0]) & (x <= edges[-1])
        counts = np.bincount(idx[inside], minlength=len(edges) - 1)
        return np.maximum(counts / len(x), 0.001)

    r, c = shares(ref), shares(cur)
    want = float(((c - r) * np.log(c / r)).sum())
    row = MO.drift_psi(spark, sf01).first()
    assert row.psi == pytest.approx(want, rel=1e-9)
    assert row.n_reference == len(ref) and row.n_current == len(cur)


def test_kolmogorov_published_values(spark):
    want = {0.0: 1.0, 0.4: 0.997192, 0.82757: 0.5, 0.999999: 0.270000, 1.000001: 0.269999, 1.3580986393225505: 0.05, 1.6276: 0.01}
    rows = spark.createDataFrame([(x,) for x in want], "x double").select("x", kolmogorov(F.col("x")).alias("p")).collect()
    assert {r.x: r.p for r in rows} == pytest.approx(want, abs=2e-5)


def _psi_and_ks(ref, cur):
    edges = np.unique(np.quantile(ref, np.linspace(0, 1, 11)))
    r, c = (np.maximum(np.histogram(x, edges)[0] / len(x), 0.001) if len(edges) > 1 else np.zeros(1) + 1 for x in (ref, cur))
    grid = np.union1d(ref, cur)
    one, two = (np.searchsorted(np.sort(x), grid, side="right") / len(x) for x in (ref, cur))
    return float(((c - r) * np.log(c / r)).sum()), float(np.abs(one - two).max())


def test_drift_report_matches_numpy(spark, sf01):
    slips = pq.read_table(os.path.join(sf01, "bet_slips.parquet")).to_pandas()
    rows = MO.drift_report(spark, sf01).collect()
    assert sorted(r.column_name for r in rows) == ["estimated_probability", "odds", "stake"]
    for r in rows:
        early = slips.placed_at < pd.Timestamp("2026-01-01")
        ref, cur = (slips.loc[side, r.column_name].dropna().to_numpy(float) for side in (early, ~early))
        assert (r.n_reference, r.n_current) == (len(ref), len(cur))
        assert (r.psi, r.ks_stat) == pytest.approx(_psi_and_ks(ref, cur), rel=1e-9)
        assert r.drifted == (r.psi >= 0.1 or r.ks_p_value < 0.05) and r.n_drifted == sum(x.drifted for x in rows)


def test_drift_of_odd_columns(spark):
    """Values on one side only give no row, and a constant baseline has no bins."""
    rows = [("2025-12-01", 1.0, 5.0, None), ("2025-12-02", None, 5.0, None)] + [("2026-02-01", None, float(v), 1.0) for v in range(9)]
    df = spark.createDataFrame(rows, "at string, early double, steady double, late double").withColumn("at", F.col("at").cast("timestamp_ntz"))
    report = drift_report(df, ["early", "steady", "late", "absent"], "at", "2026-01-01")
    got = report.collect()
    assert [(r.column_name, r.n_reference, r.n_current, r.psi) for r in got] == [("steady", 2, 9, 0.0)]
    assert got[0].ks_stat == pytest.approx(5 / 9) and not got[0].overall_drift
    assert drift_report(df.limit(0), ["early", "late"], "at", "2026-01-01").count() == 0


def test_chi_square_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "contests.parquet")).to_pandas().dropna(subset=["sport", "contest_type"])
    obs = pd.crosstab(t.sport, t.contest_type).to_numpy(dtype=float)
    exp = obs.sum(axis=1, keepdims=True) * obs.sum(axis=0, keepdims=True) / obs.sum()
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    dev = np.abs(obs - exp)
    if dof == 1:
        dev = np.maximum(dev - 0.5, 0)
    chi2 = float((dev ** 2 / exp).sum())
    row = AJ.chi_square(spark, sf01).first()
    assert row.chi2 == pytest.approx(chi2, rel=1e-9) and row.dof == dof
    assert row.cramers_v == pytest.approx(np.sqrt(chi2 / (obs.sum() * (min(obs.shape) - 1))), rel=1e-9)
    assert row.p_value == pytest.approx(D.chi2_upper(chi2, dof), rel=1e-9)


def test_stationarity_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "market_odds.parquet")).to_pandas()
    got = {r.sport: r for r in AJ.ts_stationarity(spark, sf01).collect()}
    for sport, g in t.groupby("sport"):
        series = g.groupby(g["timestamp"].dt.date).size().sort_index().to_numpy(dtype=float)
        half = len(series) // 2
        a, b = series[:half], series[half:]
        sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
        tstat = (a.mean() - b.mean()) / np.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
        assert got[sport].t_stat == pytest.approx(tstat, rel=1e-9)
        assert got[sport].variance_ratio == pytest.approx(a.var() / b.var(), rel=1e-9)


def _implied(o):
    o = o.astype(float)
    with np.errstate(divide="ignore"):
        return np.where(o > 0, 100 / (o + 100), np.abs(o) / (np.abs(o) + 100))


def test_ttest_paired_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "market_odds.parquet")).to_pandas().dropna(subset=["opening_odds", "closing_odds"])
    got = {r.sport: r for r in AJ.ttest_paired(spark, sf01).collect()}
    for sport, g in t.groupby("sport"):
        a, b = _implied(g.opening_odds.to_numpy()), _implied(g.closing_odds.to_numpy())
        d = a - b
        want = d.mean() / (d.std(ddof=1) / np.sqrt(len(d)))
        assert got[sport].t_stat == pytest.approx(want, rel=1e-9)
        assert got[sport].df == len(d) - 1


def test_ab_test_matches_numpy(spark, sf01):
    t = pq.read_table(os.path.join(sf01, "user_profiles.parquet")).to_pandas()
    c = t.loc[(t.account_tier == "standard") & t.win_rate.notna(), "win_rate"].to_numpy()
    x = t.loc[(t.account_tier == "premium") & t.win_rate.notna(), "win_rate"].to_numpy()
    sp2 = ((len(c) - 1) * c.var(ddof=1) + (len(x) - 1) * x.var(ddof=1)) / (len(c) + len(x) - 2)
    tstat = (x.mean() - c.mean()) / np.sqrt(sp2 * (1 / len(c) + 1 / len(x)))
    row = AJ.ab_test(spark, sf01).first()
    assert row.t_stat == pytest.approx(tstat, rel=1e-9)
    assert row.lift == pytest.approx(x.mean() - c.mean(), rel=1e-9)
    sig = row.p_value < 0.05
    want = "Deploy treatment" if sig and row.lift > 0 else ("Keep control" if sig else "Gather more data")
    assert row.recommendation == want


def test_normality_of_all_values(spark):
    pick = np.random.default_rng(2)
    values = {"even": pick.normal(size=7000), "skewed": pick.exponential(size=7000), "same": np.full(5, 0.1), "few": np.arange(2.0)}
    rows = [(g, float(v)) for g, some in values.items() for v in some] + [("even", None)]
    got = {r.g: r for r in normality(spark.createDataFrame(rows, "g string, v double").repartition(7), "v", "g").collect()}
    assert set(got) == {"even", "skewed", "same"} and got["even"].is_normal and not got["skewed"].is_normal
    assert got["same"].n == 5 and got["same"].skewness is None and got["same"].p_value is None and got["same"].is_normal is None
    for g in ("even", "skewed"):
        z = (values[g] - values[g].mean()) / values[g].std()
        want = (7000, (z**3).mean(), (z**4).mean() - 3, 7000 / 6 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4))
        assert (got[g].n, got[g].skewness, got[g].kurtosis, got[g].jb_stat) == pytest.approx(want, rel=1e-8)
