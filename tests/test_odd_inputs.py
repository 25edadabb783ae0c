"""Columns without values, impossible dates, and streams over folders. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgeline.functions.components import connected_components
from edgeline.operators.cleaning import clean, drop_sparse_columns, infer_text_types
from edgeline.operators.player import add_value_metrics
from edgeline.operators.user import add_risk_rules, risk_inputs
from edgeline.plans.feed_jobs import cricket_players, odds_flatten, odds_for_sport
from edgeline.sources.featurestore import content_checksum
from edgeline.sources.feeds import iso_to_utc


def test_columns_without_values_keep_all_rows(spark):
    players = spark.createDataFrame([(i, 10.0 * i, None) for i in range(5)], "player_id long, fantasy_points double, salary long")
    assert add_value_metrics(players).count() == 5
    users = spark.createDataFrame([(i, 0.5, 0.1, 2.0, None) for i in range(5)], "user_id long, win_rate double, roi double, entries_per_day double, total_wagered double")
    assert [r.risk_level for r in add_risk_rules(users).collect()] == ["high"] * 5


def test_checksum_sees_microseconds(spark):
    sums = {content_checksum(spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, us),)], f"t {kind}")).first().checksum for us in (1, 2) for kind in ("timestamp_ntz",)}
    assert len(sums) == 2


def test_impossible_dates_are_null(spark):
    df = spark.createDataFrame([("2025-13-01T10:00:00Z",), ("2025-12-01T10:00:00+02:00",)], "t string")
    assert [r[0] for r in df.select(iso_to_utc(F.col("t"))).collect()] == [None, dt.datetime(2025, 12, 1, 8)]


@pytest.mark.parametrize("length", [2, 300])
def test_components_of_long_chains(spark, length):
    links = spark.createDataFrame([(i, i + 1) for i in range(length)] + [(1000, 1001), (5000, 5000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(length + 1)}, 1000: 1000, 1001: 1000}


def test_text_that_only_looks_like_numbers(spark):
    df = spark.createDataFrame([("7d", "1e3", "5", "NaN"), ("14d", "-.5", "6", "1")], "a string, b string, c string, d string")
    assert {r.column_name: r.inferred_type for r in infer_text_types(df).collect()} == {"a": "string", "b": "double", "c": "bigint", "d": "string"}


def test_cleaning_an_empty_table(spark):
    df = spark.createDataFrame([], "user_id long, name string, joined timestamp_ntz")
    assert drop_sparse_columns(df).columns == df.columns
    result = clean(df)
    assert result.data.count() == 0 and result.report.first().rows_removed == 0


def test_odds_by_short_name(spark, sf01):
    rows = sorted(map(str, odds_for_sport(spark, sf01).collect()))
    assert rows and rows == sorted(map(str, odds_for_sport(spark, sf01, "basketball_nba").collect()))
    assert rows == sorted(map(str, odds_flatten(spark, sf01).where("sport = 'basketball_nba' and market = 'h2h'").collect()))
    assert odds_for_sport(spark, sf01, "curling").count() == 0


def test_risk_inputs_from_four_figures(spark):
    df = spark.createDataFrame([(1, 0.5, 200.0, 0, 0.1), (2, None, 50.0, 4, None)], "user_id long, win_rate double, total_wagered double, total_entries long, roi double")
    one, two = risk_inputs(df).orderBy("user_id").collect()
    assert tuple(one) == pytest.approx((1, 0, 0.5, 200, 200, 220, 20))
    assert tuple(two) == (2, 4.0, None, 12.5, 50.0, None, None)
