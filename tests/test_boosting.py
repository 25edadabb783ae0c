"""Trees grown for all folds together are those that MLlib grows for each, in far fewer jobs."""

import pytest
from pyspark.sql import functions as F
from edgeline.models import training as TR


@pytest.fixture(scope="module")
def rows(spark):
    values = [F.pmod(F.xxhash64("id", F.lit(c)), F.lit(n)).cast("double").alias(c) for c, n in (("a", 9), ("b", 90), ("c", 500))]
    made = spark.range(1500).select(*values, (F.col("id") % 3).cast("int").alias("fold"))
    made = made.withColumn("a", F.pmod(F.col("a") * 5, F.lit(9.0)).alias("a", metadata={"ml_attr": {"type": "nominal", "vals": list("012345678")}}))
    return TR.assembler("abc").transform(made.withColumn("label", 3 * F.col("a") + F.col("b") / 10 + F.sin("c"))).cache()


def test_five_folds_take_as_many_jobs_as_one(spark, rows):
    tracker = spark.sparkContext.statusTracker()
    last = lambda: max([-1, *tracker.getJobIdsForGroup()])
    before = last()
    TR.fit_calibrated_market(
        rows.select(F.monotonically_increasing_id().alias("market_id"), F.col("a").alias("opening_line"), F.col("b").alias("closing_line"),
                    F.col("c").alias("opening_odds"), F.col("c").alias("closing_odds"), F.lit("spread").alias("market_type"),
                    (F.col("label") > 17).cast("double").alias("label")), trees=30)
    assert last() - before < 300  # 30 trees of 4 levels for each of 5 folds are 600 jobs when each fold runs its own


def test_cross_validation_grows_all_folds_together(spark, rows):
    tracker = spark.sparkContext.statusTracker()
    last = lambda: max([-1, *tracker.getJobIdsForGroup()])
    before = last()
    players = rows.drop("features", "fold").select(F.monotonically_increasing_id().alias("player_id"), "label", *[F.col("abc"[i % 3]).alias(c) for i, c in enumerate(TR.PLAYER_FEATURES)])
    scores = TR.cross_validate(players, lambda: TR.player_estimator(trees=30), "player_id", "regressor")
    assert last() - before < 300  # as above
    assert sum(s["n"] for s in scores) == 1500 and all(s["rmse"] < 8 for s in scores)
