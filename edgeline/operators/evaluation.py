"""Model evaluation: regression errors, classification metrics, exact ROC AUC and curve,
probabilistic scores and profit curves.

Metrics come from aggregated counts.  Rank-based metrics (AUC, ROC curve)
reduce predictions to one row per distinct score with positive and negative
counts, then use the bucketed prefix sums of ``functions.ordering`` instead
of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeline.functions.ordering import prefix_counts


def regression_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """n, RMSE, MAE, R-squared (null for constant truth) and MAPE over non-zero truths."""
    y, f = F.col(truth).cast("double"), F.col(pred).cast("double")
    data = df.where(y.isNotNull() & f.isNotNull())
    err = y - f
    stats = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.when(y != 0, F.abs(err) / F.abs(y))).alias("_ape"),
    )
    return stats.select(
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        (F.col("_ape") * 100.0).alias("mape"),
    )


def confusion_counts(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """``(true_class, predicted_class, count)`` over all pairs of labels seen, zeros included."""
    pairs = df.groupBy(F.col(truth).alias("true_class"), F.col(pred).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count")
    )
    labels = pairs.select(F.col("true_class").alias("label")).union(pairs.select("predicted_class")).distinct()
    # labels x labels: the number of classes squared
    grid = labels.select(F.col("label").alias("true_class")).crossJoin(
        labels.select(F.col("label").alias("predicted_class"))
    )
    return grid.join(pairs, ["true_class", "predicted_class"], "left").fillna(0, subset=["count"])


def class_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per label: precision, recall, F1 (0 on zero division) and support."""
    cm = confusion_counts(df, truth, pred)
    per = cm.groupBy(F.col("true_class").alias("label")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("count"))).alias("tp"),
    ).join(
        cm.groupBy(F.col("predicted_class").alias("label")).agg(F.sum("count").alias("predicted")), "label"
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return per.withColumns({"precision": p, "recall": r}).withColumn("f1", f1).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint"), F.col("tp").cast("bigint")
    )


def classification_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """n, accuracy and support-weighted precision, recall and F1."""
    rep = class_report(df, truth, pred)
    tot = F.sum("support")
    return rep.agg(
        tot.alias("n"),
        (F.sum("tp") / tot).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"),
    )


def class_report_with_averages(df: DataFrame, truth: str, pred: str) -> DataFrame:
    rep = class_report(df, truth, pred)
    per = rep.select(F.col("label").cast("string").alias("label"), "precision", "recall", "f1", "support")
    tot = F.sum("support")
    macro = rep.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        tot.cast("bigint").alias("support"),
    )
    weighted = rep.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"),
        tot.cast("bigint").alias("support"),
    )
    return per.unionByName(macro).unionByName(weighted)


def score_counts(df: DataFrame, score: str, positive: F.Column, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., score, pos, neg)`` per distinct score."""
    return df.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group: P(positive scores above negative) with ties one half."""
    keys = list(by)
    pref = prefix_counts(counts, keys, "score", "neg")
    part = pref.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.max("n").alias("negatives"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return part.select(*keys, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), positive_label=1) -> DataFrame:
    data = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = score_counts(data, score, F.col(label) == positive_label, by)
    # negatives with no positives still need a total: prefix_counts gives n per key from all rows
    return auc_from_counts(counts, by)


def roc_curve(df: DataFrame, label: str, score: str, positive_label=1) -> DataFrame:
    """ROC points per distinct score (descending) from (0, 0), dropping collinear interior points."""
    data = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = score_counts(data, score, F.col(label) == positive_label)
    tot = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pos_below = prefix_counts(counts.select("score", F.col("pos").alias("w")), [], "score", "w").select(
        "score", F.col("below").alias("_pb")
    )
    neg_below = prefix_counts(counts.select("score", F.col("neg").alias("w")), [], "score", "w").select(
        "score", F.col("below").alias("_nb")
    )
    pts = counts.join(pos_below, "score").join(neg_below, "score").crossJoin(tot).select(
        "score",
        (F.col("_P") - F.col("_pb")).alias("tp"),
        (F.col("_N") - F.col("_nb")).alias("fp"),
        "_P",
        "_N",
    )
    # one row per distinct score: the curve itself
    order = Window.orderBy(F.desc("score"))
    w = pts.withColumns(
        {
            "_ptp": F.lag("tp").over(order),
            "_pfp": F.lag("fp").over(order),
            "_ntp": F.lead("tp").over(order),
            "_nfp": F.lead("fp").over(order),
        }
    )
    interior = F.col("_ptp").isNotNull() & F.col("_ntp").isNotNull()
    same = ((F.col("fp") - F.col("_pfp")) == (F.col("_nfp") - F.col("fp"))) & (
        (F.col("tp") - F.col("_ptp")) == (F.col("_ntp") - F.col("tp"))
    )
    kept = w.where(~(interior & same))
    pts_out = kept.select(
        F.row_number().over(order).cast("int").alias("step"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("_P")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "step int, threshold double, fpr double, tpr double")
    return origin.unionByName(pts_out)


def probabilistic_scores(df: DataFrame, label: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """n, log loss (probabilities clipped to [eps, 1 - eps]) and Brier score."""
    y, p = F.col(label).cast("double"), F.col(prob).cast("double")
    data = df.where(y.isNotNull() & p.isNotNull())
    q = F.when(p < eps, F.lit(eps)).when(p > 1 - eps, F.lit(1 - eps)).otherwise(p)
    return data.agg(
        F.count(F.lit(1)).alias("n"),
        (-F.avg(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
        F.avg((p - y) * (p - y)).alias("brier_score"),
    )


def profit_curve(df: DataFrame, label: str, prob: str, n_thresholds: int = 100,
                 tn_value: float = 1.0, fp_value: float = -1.0, fn_value: float = -1.0,
                 tp_value: float = 0.0) -> DataFrame:
    """Mean profit at thresholds i / (n - 1); a row is positive when its probability reaches t."""
    y, p = F.col(label), F.col(prob).cast("double")
    data = df.where(y.isNotNull() & p.isNotNull())
    counts = score_counts(data, prob, y == 1)
    k = n_thresholds - 1
    # highest threshold index i with i / k <= score, exact on the same doubles as the thresholds
    base = F.floor(F.col("score") * k).cast("int")
    idx = (
        F.when((base + 1 <= k) & ((base + 1) / F.lit(float(k)) <= F.col("score")), base + 1)
        .when(base / F.lit(float(k)) > F.col("score"), base - 1)
        .otherwise(base)
    )
    idx = F.least(idx, F.lit(k))
    per = counts.groupBy(idx.alias("_top")).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    grid = df.sparkSession.range(n_thresholds).select(F.col("id").cast("int").alias("step"))
    tot = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    # rows whose top index >= step are predicted positive at that step
    joined = grid.join(per, F.col("_top") >= F.col("step"), "left").groupBy("step").agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("tp"), F.coalesce(F.sum("_n"), F.lit(0)).alias("fp")
    )
    out = joined.crossJoin(tot).select(
        "step",
        (F.col("step") / F.lit(float(k))).alias("threshold"),
        (
            (
                tn_value * (F.col("_N") - F.col("fp"))
                + fp_value * F.col("fp")
                + fn_value * (F.col("_P") - F.col("tp"))
                + tp_value * F.col("tp")
            )
            / (F.col("_P") + F.col("_N"))
        ).alias("profit"),
    )
    return out


def multiclass_auc(df: DataFrame, label: str, probs: str, n_classes: int) -> DataFrame:
    """One-against-rest exact AUC per class and their support-weighted mean (repeated on every row)."""
    data = df.where(F.col(label).isNotNull() & F.col(probs).isNotNull())
    long = data.select(F.col(label).alias("_y"), F.posexplode(probs).alias("class", "_score")).where(
        F.col("class") < n_classes)
    counts = long.groupBy("class", F.col("_score").cast("double").alias("score")).agg(
        F.count_if(F.col("_y") == F.col("class")).alias("pos"), F.count_if(F.col("_y") != F.col("class")).alias("neg"))
    auc = auc_from_counts(counts, ["class"]).select(
        F.col("class").cast("int").alias("class"), F.col("positives").alias("support"), "auc")
    weighted = auc.agg(
        (F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("support")))
         / F.sum(F.when(F.col("auc").isNotNull(), F.col("support")))).alias("weighted_auc"))
    return auc.crossJoin(weighted)
