"""Distributed order statistics against NumPy/pandas, with ties, nulls, a hot group and repartitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edgeline.functions import ordering as O


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    n = 3000
    groups = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", "c"], size=n))
    values = np.round(rng.normal(size=n) * 10, 1)  # rounding makes many ties
    values[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"id": np.arange(n), "g": groups, "v": values})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    return pdf, df


@pytest.mark.parametrize("parts", [1, 13])
def test_exact_quantiles(data, parts):
    pdf, df = data
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = O.exact_quantiles(df.repartition(parts), ["v"], probs, by=["g"]).collect()
    for r in got:
        vals = pdf.loc[pdf.g == r.g, "v"].dropna().to_numpy()
        want = np.quantile(vals, probs)
        assert [r[f"q{int(round(p * 100)):02d}"] for p in probs] == pytest.approx(list(want), abs=1e-9)


@pytest.mark.parametrize("parts", [1, 13])
def test_percent_ranks(data, parts):
    pdf, df = data
    got = O.percent_ranks(df.repartition(parts), "v", {"in_group": ["g"], "overall": []}).toPandas()
    nn = pdf.dropna(subset=["v"]).copy()
    nn["in_group"] = nn.groupby("g")["v"].rank(method="average") / nn.groupby("g")["v"].transform("count")
    nn["overall"] = nn["v"].rank(method="average") / len(nn)
    merged = got.merge(nn[["id", "in_group", "overall"]], on="id", how="left", suffixes=("", "_want"))
    for c in ("in_group", "overall"):
        a, b = merged[c].to_numpy(dtype=float), merged[f"{c}_want"].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b))
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], atol=1e-12)


def test_dense_codes(spark):
    words = ["b", "B", "a", " a", "ä", "a", "zz", "b"]  # case, blanks and accents count
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, w string").repartition(3)
    got = {r.w: r.code for r in O.dense_codes(df, "w", "code").collect()}
    assert got == {w: i for i, w in enumerate(sorted(set(words)))}


def test_one_value_in_most_rows(spark):
    """Positions stay exact where one value dominates, and nothing stays cached."""
    values = [7.0] * 900 + [float(i) for i in range(60)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(5)
    some = pd.Series(values).dropna()
    want = (some.rank(method="average") / len(some)).to_dict()
    got = {r.id: r["rank"] for r in O.percent_ranks(df, "v", {"rank": []}).collect()}
    assert got.pop(960) is None and got == pytest.approx(want)
    assert O.exact_quantiles(df, ["v"], [0.01, 0.5, 0.99]).first()[1:] == pytest.approx(np.quantile(some, [0.01, 0.5, 0.99]))


def test_running_totals_of_two_weights(spark):
    rows = [(g, float(v), v % 3, v % 5) for g in ("a", None) for v in range(50)]
    df = spark.createDataFrame(rows, "g string, value double, x long, y long")
    for r in O.running_totals(df, ["g"], "value", ["x", "y"]).collect():
        below = [t for t in rows[:50] if t[1] < r.value]
        assert (r.below_x, r.below_y) == (sum(t[2] for t in below), sum(t[3] for t in below))
        assert (r.n_x, r.n_y) == (sum(t[2] for t in rows[:50]), sum(t[3] for t in rows[:50]))
