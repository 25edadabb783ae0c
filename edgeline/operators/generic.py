"""Generic feature engineering: calendar parts, pairwise ratios, z-scores, ranks, scalers, encoders.

Fitted transforms (scalers, encoders) are split into ``fit`` and
``transform``: ``fit`` reduces the data to a handful of parameters (one
aggregation), which can be saved and applied to later batches or streams.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeline.functions.columns import flag, safe_div, timestamp_columns
from edgeline.functions.ordering import column_percent_ranks, dense_codes
from edgeline.operators.cleaning import numeric_fields


def datetime_features(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``c_year``, ``c_month``, ``c_dayofweek`` (Monday 0), ``c_hour``, ``c_is_weekend`` per timestamp column."""
    cols = list(cols) if cols is not None else timestamp_columns(df)
    exprs = {}
    for c in cols:
        x = F.col(c)
        dow = F.weekday(x)
        exprs.update(
            {
                f"{c}_year": F.year(x).cast("int"),
                f"{c}_month": F.month(x).cast("int"),
                f"{c}_dayofweek": dow.cast("int"),
                f"{c}_hour": F.hour(x).cast("int"),
                f"{c}_is_weekend": flag(dow.isin(5, 6)),
            }
        )
    return df.withColumns(exprs)


def first_numeric(df: DataFrame, n: int = 5) -> list[str]:
    return numeric_fields(df)[:n]


def ratio_features(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``{a}_to_{b}_ratio`` for each pair a before b of the first five numeric columns."""
    cols = list(cols) if cols is not None else first_numeric(df)
    exprs = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            exprs[f"{a}_to_{b}_ratio"] = safe_div(a, b)
    return df.withColumns(exprs)


def zscore_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``{c}_zscore`` with sample deviation; null for a null value or a constant column."""
    stats = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    exprs = {
        f"{c}_zscore": F.try_divide(F.col(c).cast("double") - F.col(f"_m{i}"), F.col(f"_s{i}"))
        for i, c in enumerate(cols)
    }
    drop = [f"_m{i}" for i in range(len(cols))] + [f"_s{i}" for i in range(len(cols))]
    return df.crossJoin(stats).withColumns(exprs).drop(*drop)


def statistical_features(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Z-scores and tie-averaged percentile ranks of the first five numeric columns."""
    cols = list(cols) if cols is not None else first_numeric(df)
    return column_percent_ranks(zscore_columns(df, cols), cols)


def create_features(df: DataFrame) -> DataFrame:
    """Calendar features, then ratios, then statistics; each step picks its columns afresh."""
    out = datetime_features(df)
    out = ratio_features(out)
    return statistical_features(out)


@dataclass
class ScalerModel:
    """Per-column ``shift`` and ``scale``: transform gives (x - shift) / scale, 0 when scale is 0."""

    kind: str
    columns: list[str]
    shift: dict[str, float | None] = field(default_factory=dict)
    scale: dict[str, float | None] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c in self.columns:
            sh, sc = self.shift.get(c), self.scale.get(c)
            x = F.col(c).cast("double")
            if sh is None:
                exprs[c] = F.lit(None).cast("double")
            elif not sc:
                exprs[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
            else:
                exprs[c] = (x - F.lit(sh)) / F.lit(sc)
        return df.withColumns(exprs)

    def save(self, spark, path: str) -> None:
        """Write the fitted parameters as a one-row JSON table on the shared file system."""
        row = {"kind": self.kind, "columns": json.dumps(self.columns), "shift": json.dumps(self.shift),
               "scale": json.dumps(self.scale)}
        spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark, path: str) -> "ScalerModel":
        d = spark.read.json(path).first()
        return cls(d["kind"], json.loads(d["columns"]), json.loads(d["shift"]), json.loads(d["scale"]))


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Mean and population deviation of each column (one aggregation)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return ScalerModel(
        "standard", list(cols), {c: row[f"m{i}"] for i, c in enumerate(cols)},
        {c: row[f"s{i}"] for i, c in enumerate(cols)},
    )


def fit_minmax_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Minimum and range of each column (one aggregation)."""
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    shift, scale = {}, {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        shift[c] = None if lo is None else float(lo)
        scale[c] = None if lo is None else float(hi) - float(lo)
    return ScalerModel("minmax", list(cols), shift, scale)


@dataclass
class OneHotModel:
    """Distinct values per column, in code-point order; the first is the dropped baseline."""

    values: dict[str, list[str]]

    def transform(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        exprs = {}
        for c, vals in self.values.items():
            for v in vals[1:]:
                exprs[f"{c}_{v}"] = F.coalesce(F.col(c) == F.lit(v), F.lit(False))
        out = df.withColumns(exprs)
        return out.drop(*self.values) if drop_source else out


def fit_one_hot(df: DataFrame, cols: Sequence[str], max_values: int = 10) -> OneHotModel:
    """Collect at most ``max_values`` distinct values per column; more is an error (use label codes)."""
    values = {}
    for c in cols:
        got = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(max_values + 1).collect()]
        if len(got) > max_values:
            raise ValueError(f"{c} has more than {max_values} values; encode it with label codes")
        values[c] = sorted(got)
    return OneHotModel(values)


def label_encode(df: DataFrame, col: str, out: str | None = None, null_text: str = "nan") -> DataFrame:
    """0-based code of each text in sorted code-point order; null becomes ``null_text`` first."""
    out = out or f"{col}_code"
    texts = df.withColumn("_text", F.coalesce(F.col(col).cast("string"), F.lit(null_text)))
    return dense_codes(texts, "_text", out).drop("_text")
