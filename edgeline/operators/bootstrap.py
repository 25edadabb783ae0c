"""Bootstrap confidence intervals with Poisson resampling weights.

Resampling n rows with replacement is approximated by giving every row an independent Poisson(1) weight per replicate
(Chamandy et al., 2012). The weights of equal values add up to one Poisson draw with their count as mean, so values are counted
first and each distinct one is drawn once per replicate. Draws are seeded by chunks of values, which depend only on the values:
the same seed gives the same result however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeline.sources.tables import ensure_checkpoint_dir

DEFAULT_REPLICATES = 10_000
MIN_REPLICATES = 200
CHUNK = 4000  # distinct values drawn together


@cache
def _small_counts() -> np.ndarray:
    """Poisson draws by mean (rows, 0 to 32) and by 65,536 even steps of probability."""
    k = np.arange(1, 128)
    below = np.stack([np.exp(-n) * np.cumsum(np.append(1, np.cumprod(n / k))) for n in range(33)])
    steps = (np.arange(65536) + 0.5) / 65536
    return np.stack([np.searchsorted(row, steps) for row in below]).astype(float)


def _weights(counts: np.ndarray, replicates: int, seed: Sequence[int], block: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of replicates with a Poisson weight for each value (row) and replicate (column)."""
    rng, small = np.random.default_rng(seed), counts <= 32
    for start in range(0, replicates, block):
        reps = np.arange(start, min(start + block, replicates))
        drawn = np.empty((len(counts), len(reps)))
        steps = rng.integers(0, 65536, (small.sum(), len(reps)))
        drawn[small] = _small_counts().ravel()[counts[small, None] * 65536 + steps]
        drawn[~small] = rng.poisson(counts[~small, None].astype(float), ((~small).sum(), len(reps)))
        yield reps, drawn


def resampled(counts: DataFrame, replicates: int, seed: int, sums: bool) -> DataFrame:
    """Draws for each ``(_g, _x, _n)`` row of ``counts``, a group's distinct value and its count.

    With ``sums``, they come as one row per group, replicate and chunk of values: ``_w``, ``_wx`` and ``_wx2``, the sums of the
    weights and of their products with the value and its square. Otherwise each value drawn has a row with its weight ``_w``.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    chunks = counts.count() // (CHUNK if sums else CHUNK // 20) + 1  # a row for each draw takes more room

    def draw(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_g", "_x"])
        groups, own = np.unique(pdf["_g"].to_numpy(str), return_inverse=True)
        x, drawn = pdf["_x"].to_numpy(), []
        member = (np.arange(len(groups))[:, None] == own).astype(float)
        for reps, w in _weights(pdf["_n"].to_numpy(), replicates, [seed, key[0]]):
            if sums:
                totals = [((member * f) @ w).ravel() for f in (1, x, x * x)]
                drawn.append(pd.DataFrame({"_g": np.repeat(groups, len(reps)), "_rep": np.tile(reps, len(groups)), **dict(zip(("_w", "_wx", "_wx2"), totals))}))
            else:
                row, rep = np.nonzero(w)
                drawn.append(pd.DataFrame({"_g": pdf["_g"].to_numpy()[row], "_rep": reps[rep], "_x": x[row], "_w": w[row, rep].astype(int)}))
        return pd.concat(drawn)

    columns = "_w double, _wx double, _wx2 double" if sums else "_x double, _w long"
    chunk = F.pmod(F.xxhash64("_g", "_x"), F.lit(chunks)).alias("_chunk")
    # few rows, but much work for each: keep Spark from joining the partitions
    return counts.select("*", chunk).repartition(chunks, "_chunk").groupBy("_chunk").applyInPandas(draw, f"_g string, _rep int, {columns}")


def bootstrap_ci(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    statistic: str = "mean",
    replicates: int = DEFAULT_REPLICATES,
    ci: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Point estimate, standard error and percentile interval of a statistic per group.

    ``statistic`` is mean, median or std (population); anything else means mean.
    """
    if replicates < MIN_REPLICATES:
        raise ValueError(f"use at least {MIN_REPLICATES} replicates")
    stat = statistic if statistic in ("mean", "median", "std") else "mean"
    group = F.to_json(F.struct(*by), {"ignoreNullFields": "false"}) if by else F.lit("")
    data = df.where(F.col(value).isNotNull()).select(*by, group.alias("_g"), F.col(value).cast("double").alias("_x"))
    x = F.col("_x")
    exact = {"mean": F.avg(x), "median": F.percentile(x, 0.5), "std": F.stddev_pop(x)}[stat]
    point = data.groupBy("_g", *by).agg(F.count(x).alias("n"), exact.alias("point_estimate"))
    drawn = resampled(data.groupBy("_g", "_x").agg(F.count("*").alias("_n")), replicates, seed, stat != "median")
    if stat == "median":
        per_rep = drawn.groupBy("_g", "_rep").agg(F.percentile(x, 0.5, F.col("_w")).alias("_s"))
    else:
        w, wx, wx2 = (F.sum(c) for c in ("_w", "_wx", "_wx2"))
        mean = F.try_divide(wx, w)
        spread = F.sqrt(F.greatest(F.try_divide(wx2, w) - mean * mean, F.lit(0.0)))
        per_rep = drawn.groupBy("_g", "_rep").agg((mean if stat == "mean" else spread).alias("_s"))
    lo, hi = (1 - ci) / 2, 1 - (1 - ci) / 2
    spread = per_rep.groupBy("_g").agg(
        F.stddev_pop("_s").alias("std_error"),
        F.percentile("_s", lo).alias("ci_low"),
        F.percentile("_s", hi).alias("ci_high"),
    )
    return point.join(spread, "_g", "left").select(*by, "n", "point_estimate", "std_error", "ci_low", "ci_high")
