"""Weighted ensembles of binary-outcome probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_probabilities(df: DataFrame, prob_cols: Sequence[str], weights: Sequence[float] | None = None) -> DataFrame:
    """``probabilities = [1 - p, p]`` and ``prediction = p > 0.5`` with p the weighted mean of ``prob_cols``.

    Weights default to equal and are divided by their sum.  No models, or a
    weight count different from the model count, is an error.  A null input
    gives null outputs.
    """
    cols = list(prob_cols)
    if not cols:
        raise ValueError("an ensemble needs at least one model")
    w = list(weights) if weights is not None else [1.0] * len(cols)
    if len(w) != len(cols):
        raise ValueError(f"{len(w)} weights for {len(cols)} models")
    total = float(sum(w))
    p = sum((F.col(c) * (wi / total) for c, wi in zip(cols, w)), F.lit(0.0))
    return df.withColumn("_p", p).withColumns(
        {
            "probabilities": F.when(F.col("_p").isNotNull(), F.array(F.lit(1.0) - F.col("_p"), F.col("_p"))),
            "prediction": F.when(F.col("_p").isNotNull(), (F.col("_p") > 0.5).cast("int")),
        }
    ).drop("_p")
