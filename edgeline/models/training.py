"""Training, scoring and evaluation of the platform's four models with MLlib.

* Player: gradient-boosted regression trees on ten season-average features.
* Risk: three-class random forest on six account features.
* Market: boosted binary classifier with five-fold isotonic calibration
  (each fold's model is mapped by an isotonic fit on its held-out fold; the
  five calibrated probabilities are averaged).
* Anomaly: isolation forest on standardised account features.

Splits and folds come from a seeded 64-bit hash of the row key, so a row's
side never depends on partitioning or on which other rows exist.  Boosted
trees are grown for all folds in shared passes over the rows; the forests of
the folds are independent Spark jobs and run concurrently from a small thread
pool, as ``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeline.functions.ordering import prefix_counts
from edgeline.models.boosting import fit_folds
from edgeline.sources.tables import ensure_checkpoint_dir

PLAYER_FEATURES = [
    "games_played", "points_avg", "assists_avg", "rebounds_avg", "steals_avg", "blocks_avg", "turnovers_avg",
    "fg_pct", "salary", "consistency_score",
]
RISK_FEATURES = ["total_entries", "win_rate", "avg_entry_fee", "total_wagered", "total_won", "net_profit"]
MARKET_FEATURES = ["opening_line", "closing_line", "opening_odds", "closing_odds", "market_type_enc"]
MARKET_RAW = ["opening_line", "closing_line", "opening_odds", "closing_odds", "market_type"]
RISK_LEVELS = ["low", "medium", "high"]
SEED = 42
PARALLEL_FITS = 5
ROWS_PER_PARTITION = 50_000


def risk_class(score: Column) -> Column:
    """0 for risk_score <= 33, 1 for <= 66, 2 above."""
    return F.when(score <= 33, 0).when(score <= 66, 1).otherwise(2).cast("int")


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a seeded hash of ``key``."""
    return F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / float(2**63)


def holdout_split(df: DataFrame, key: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    """Adds ``split``: 'test' for a seeded-hash share of keys, else 'train'."""
    return df.withColumn("split", F.when(unit_hash(F.col(key), seed) < test_share, "test").otherwise("train"))


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = SEED, stratify: str | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1.  Stratified folds deal each class's rows round-robin in hash order.

    The within-class rank comes from the bucketed prefix sums of
    ``functions.ordering``, so no single task sorts a whole class.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    if stratify is None:
        return df.withColumn("fold", F.pmod(h, F.lit(k)).cast("int"))
    tagged = df.withColumn("_h", h.cast("double") + F.lit(0.0))
    counts = tagged.groupBy(stratify, "_h").agg(F.count(F.lit(1)).alias("_w"))
    ranks = prefix_counts(counts, [stratify], "_h", "_w").select(stratify, "_h", "below", "_w")
    # equal hashes share a rank block; ``below`` plus position within a block is the row's rank
    joined = tagged.join(ranks, [stratify, "_h"])
    from pyspark.sql import Window

    tie = F.row_number().over(Window.partitionBy(stratify, "_h").orderBy(key)) - 1
    return joined.withColumn("fold", F.pmod(F.col("below") + tie, F.lit(k)).cast("int")).drop("_h", "below", "_w")


def cached_rows(rows: DataFrame) -> DataFrame:
    """``rows`` cached in as many partitions as their number asks for.

    Trees take a job for each of their levels, so many near-empty partitions would cost more than the work.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.coalesce(rows.count() // ROWS_PER_PARTITION + 1).cache()


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def player_estimator(trees: int = 200, rate: float = 0.05, depth: int = 4, seed: int = SEED) -> Pipeline:
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxIter=trees, stepSize=rate, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler(PLAYER_FEATURES), gbt])


def risk_estimator(trees: int = 200, depth: int = 8, seed: int = SEED) -> Pipeline:
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler(RISK_FEATURES), rf])


def player_rows(players: DataFrame) -> DataFrame:
    return players.dropna(subset=[*PLAYER_FEATURES, "fantasy_points"]).withColumn(
        "label", F.col("fantasy_points").cast("double"))


def risk_rows(users: DataFrame) -> DataFrame:
    return users.dropna(subset=[*RISK_FEATURES, "risk_score"]).withColumn("label", risk_class(F.col("risk_score")))


def market_rows(markets: DataFrame) -> DataFrame:
    return markets.dropna(subset=[*MARKET_RAW, "result"]).withColumn("label", F.col("result").cast("double"))


def regression_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    err = F.col(label) - F.col(prediction)
    r = pred.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("sst"), F.count(F.lit(1)).alias("n"),
    ).first()
    r2 = None if not r["sst"] else 1.0 - r["sse"] / r["sst"]
    return {"rmse": r["rmse"], "mae": r["mae"], "r2": r2, "n": r["n"], "mse": (r["rmse"] or 0.0) ** 2}


def classification_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    from edgeline.operators.evaluation import classification_metrics

    r = classification_metrics(pred.select(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p")),
                               "y", "p").first()
    return {"accuracy": r["accuracy"], "f1_weighted": r["f1"], "n": r["n"]}


def fit_calibrated_market(train: DataFrame, folds: int = 5, seed: int = SEED, key: str = "market_id",
                          trees: int = 200, rate: float = 0.05, depth: int = 4) -> PipelineModel:
    """One pipeline from raw market rows to ``probability_1``, the mean of all folds' calibrated probabilities.

    All folds share one encoder of market types, fitted on every training row, so a rare type has one code
    everywhere.  Each fold writes its own columns; scoring therefore needs no join.
    """
    encoder = StringIndexer(inputCol="market_type", outputCol="market_type_enc", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(train)
    vectors = assembler(MARKET_FEATURES)
    tagged = cached_rows(assign_folds(vectors.transform(encoder.transform(train)), key, folds, seed, stratify="label")
                         .select("features", "label", "fold"))

    boosters = [
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, stepSize=rate, maxDepth=depth, seed=seed,
                      predictionCol=f"class_{i}").setRawPredictionCol(f"raw_{i}").setProbabilityCol(f"fold_probability_{i}")
        for i in range(folds)
    ]

    def calibrated(i: int, base: GBTClassificationModel) -> list:
        held = base.transform(tagged.where(F.col("fold") == i))
        isotonic = IsotonicRegression(featuresCol=f"fold_probability_{i}", featureIndex=1, labelCol="label",
                                      predictionCol=f"calibrated_{i}")
        return [base, isotonic.fit(held)]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fitted = [stage for pair in pool.map(calibrated, range(folds), fit_folds(boosters, tagged, range(folds))) for stage in pair]
    tagged.unpersist()
    total = " + ".join(f"calibrated_{i}" for i in range(folds))
    mean = SQLTransformer(statement=f"SELECT *, ({total}) / {folds} AS probability_1 FROM __THIS__")
    return PipelineModel([encoder, vectors, *fitted, mean])


def fit_pipelines(pipeline: Pipeline, rows: DataFrame, left_out: Sequence[int]) -> list[PipelineModel]:
    """``pipeline`` fitted for each fold in ``left_out`` on the rows of all others."""
    *before, trees = pipeline.getStages()
    if isinstance(trees, GBTRegressor):
        ready = PipelineModel(before).transform(rows)
        return [PipelineModel([*before, model]) for model in fit_folds([trees] * len(left_out), ready, left_out)]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        return list(pool.map(lambda i: pipeline.fit(rows.where(F.col("fold") != i)), left_out))


def cross_validate(rows: DataFrame, estimator_fn, key: str, kind: str, folds: int = 5, seed: int = SEED) -> list[dict]:
    """Per-fold scores of models fitted on the other folds; stratified for classifiers."""
    tagged = cached_rows(assign_folds(rows, key, folds, seed, stratify="label" if kind == "classifier" else None))

    def scored(i: int, model: PipelineModel) -> dict:
        pred = model.transform(tagged.where(F.col("fold") == i))
        scores = regression_scores(pred) if kind == "regressor" else classification_scores(pred)
        scores["fold"] = i + 1
        return scores

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        out = list(pool.map(scored, range(folds), fit_pipelines(estimator_fn(), tagged, range(folds))))
    tagged.unpersist()
    return out


def risk_outputs(pred: DataFrame) -> DataFrame:
    """Class, probabilities, level and confidence score from a classifier's probability vector."""
    probs = vector_to_array("probability")
    top = F.array_max(probs)
    cls = (F.array_position(probs, top) - 1).cast("int")
    levels = F.array(*[F.lit(x) for x in RISK_LEVELS])
    return pred.select(
        "*",
        cls.alias("risk_class"),
        probs.alias("probabilities"),
        F.get(levels, cls).alias("risk_level"),
        (top * 100.0).alias("risk_score_out"),
    )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
