"""The calibrated market model: one encoding of market types for all folds, and scoring without joins."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from edgeline.models import training as TR


@pytest.fixture(scope="module")
def markets(spark):
    """Markets made up for the test: the side with the lower opening line wins, and one market has a type of its own."""
    i = F.col("id")
    kind = F.when(i == 7, "alternate").when(i % 2 == 0, "moneyline").otherwise("spread")
    return spark.range(200).select(
        i.alias("market_id"), (i % 10).cast("double").alias("opening_line"), (i % 7).cast("double").alias("closing_line"),
        (i % 5 - 110).alias("opening_odds"), (i % 3 - 110).alias("closing_odds"), kind.alias("market_type"),
        (i % 10 < 5).cast("long").alias("result"))


@pytest.fixture(scope="module")
def model(markets):
    return TR.fit_calibrated_market(TR.market_rows(markets), trees=3, depth=2)


def test_folds_share_the_code_of_a_rare_type(markets, model):
    assert model.stages[0].labels == ["alternate", "moneyline", "spread"]
    codes = model.transform(markets).select("market_type", "market_type_enc").distinct().collect()
    assert {r.market_type: r.market_type_enc for r in codes} == {"alternate": 0.0, "moneyline": 1.0, "spread": 2.0}


def test_reloaded_model_scores_the_same_without_joins(markets, model, tmp_path):
    model.save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    both = [m.transform(markets).select("market_id", "probability_1") for m in (model, again)]
    assert sorted(map(tuple, both[0].collect())) == sorted(map(tuple, both[1].collect()))
    assert "Join" not in both[1]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("estimator,features", [
    (TR.player_estimator, TR.PLAYER_FEATURES), (TR.risk_estimator, TR.RISK_FEATURES)], ids=["player", "risk"])
def test_trees_keep_no_node_of_each_row_and_stay_the_same(spark, estimator, features):
    rows = spark.range(300).select(*[F.pmod(F.xxhash64("id", F.lit(c)), F.lit(50)).cast("double").alias(c) for c in features])
    rows = rows.withColumn("label", (F.col(features[0]) > F.col(features[1])).cast("double"))
    plain, cached = estimator(trees=3, depth=3), estimator(trees=3, depth=3)
    assert not plain.getStages()[-1].getCacheNodeIds()
    cached.getStages()[-1].setCacheNodeIds(True)
    trees = [e.fit(rows).stages[-1].toDebugString.split("\n", 1)[1] for e in (plain, cached)]
    assert trees[0] == trees[1]
