from pyspark.sql import functions as F

from edgeline.operators.validation import CONTRACTS, validate
from edgeline.plans import cleaning_jobs as CJ


def test_three_users_out_of_range(spark):
    users = spark.createDataFrame(
        [(1, "a", 10, 1.5), (2, "b", 20, 0.5), (3, "c", 30, -0.1)],
        "user_id bigint, username string, total_entries bigint, win_rate double",
    )
    rows = validate(users, CONTRACTS["user_profiles"], "user_profiles").collect()
    checks = [r for r in rows if r.check_name != "verdict"]
    verdict = [r for r in rows if r.check_name == "verdict"][0]
    assert not verdict.passed
    failed = sorted(r.check_name for r in checks if not r.passed)
    assert failed == ["min_rows", "range"]
    assert sum(r.passed for r in checks) == 8
    assert [r.bad_count for r in checks if r.check_name == "range"] == [2]


def test_contracts_on_tables(spark, sf01):
    out = CJ.validate_contract(spark, sf01)
    assert out.where(F.col("check_name") == "verdict").count() == 3
    assert out.where(F.col("passed").isNull()).count() == 0


def test_one_hot_drops_first(spark, sf01):
    out = CJ.encode_one_hot(spark, sf01)
    assert "sport" not in out.columns and "contest_type" not in out.columns
    assert "sport_MLB" not in out.columns and "sport_NBA" in out.columns


def test_scaler_round_trip_applies_to_later_rows(spark, sf001, tmp_path):
    from edgeline.operators.generic import ScalerModel, fit_standard_scaler

    players = spark.read.parquet(f"{sf001}/players.parquet")
    model = fit_standard_scaler(players, ["points_avg", "salary"])
    model.save(spark, str(tmp_path / "scaler"))
    again = ScalerModel.load(spark, str(tmp_path / "scaler"))
    a = model.transform(players).select("player_id", "points_avg", "salary").collect()
    b = again.transform(players).select("player_id", "points_avg", "salary").collect()
    assert a == b
