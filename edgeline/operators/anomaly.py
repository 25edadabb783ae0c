"""Statistical anomaly flags: values far from the column mean in sample deviations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zscore_flags(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Add boolean ``{c}_anomaly`` (|z| > threshold, sample std) and ``total_anomaly_flags``.

    Unknown columns are skipped.  A null value or a constant column gives
    false.  The means and deviations are one global aggregate joined as a
    single row.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df.withColumn("total_anomaly_flags", F.lit(0))
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in present], *[F.stddev_samp(c).alias(f"_s_{c}") for c in present]
    )
    flags = {}
    for c in present:
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        z_big = F.abs(F.col(c) - m) / s > threshold
        flags[f"{c}_anomaly"] = F.coalesce(F.when(s > 0, z_big), F.lit(False))
    out = df.crossJoin(stats).withColumns(flags)
    total = sum((F.col(f"{c}_anomaly").cast("int") for c in present), F.lit(0))
    return out.withColumn("total_anomaly_flags", total.cast("int")).drop(
        *[f"_m_{c}" for c in present], *[f"_s_{c}" for c in present]
    )
