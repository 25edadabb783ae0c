"""Player features over a box-score game log and a player pool.

The game log holds one line per player per game, plus later corrections of
a line (same ``game_id``/``player_id``, newer ``updated_at``) and exact
repeats.  ``latest_lines`` reduces it to one line per pair with a single
hash aggregation (partial aggregation before the shuffle, no sort), after
which every per-player feature is a window on ``player_id`` ordered by game.
Pool-wide statistics (z-scores, the salary median, ranks) are one-row
aggregates or the bucketed prefix sums of ``functions.ordering``, never a
window without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeline.functions.columns import clip, safe_div
from edgeline.functions.ordering import exact_quantiles, percent_ranks
from edgeline.sources.tables import ensure_checkpoint_dir

LINE_KEY = ("game_id", "player_id")
GAME_ORDER = ("game_date", "game_id")
ROLLING_STATS = ("pts", "ast", "reb", "fantasy_points")
ROLLING_WINDOWS = (3, 5, 10)
SALARY_TIERS = ("budget", "mid", "premium", "elite")


def latest_lines(logs: DataFrame, key: Sequence[str] = LINE_KEY, cluster_by: str | None = None) -> DataFrame:
    """One line per ``key``: the latest ``updated_at``, ties to the larger ``stat_id``.

    Exact repeats collapse on the way, since equal rows carry equal ordering
    keys.  Project the columns you need first: the chosen line is a struct of
    every input column.  With ``cluster_by`` (a column of ``key``, such as
    ``player_id``) the rows are hash-partitioned by it once, which also
    satisfies later per-player windows, so the job shuffles once instead of twice.
    """
    cols = logs.columns
    best = F.max_by(F.struct(*cols), F.struct("updated_at", "stat_id"))
    src = logs.repartition(cluster_by) if cluster_by else logs
    # key columns come from the grouping (not the struct) so the known partitioning carries forward
    picked = src.groupBy(*key).agg(best.alias("_line"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_line.{c}").alias(c) for c in cols])


def player_window(by: str = "player_id", order: Sequence[str] = GAME_ORDER) -> Window:
    return Window.partitionBy(by).orderBy(*order)


def add_rolling_averages(
    lines: DataFrame,
    stats: Sequence[str] = ROLLING_STATS,
    windows: Sequence[int] = ROLLING_WINDOWS,
    by: str = "player_id",
    order: Sequence[str] = GAME_ORDER,
) -> DataFrame:
    """``{stat}_rolling_{w}``: mean over the current line and up to ``w - 1`` before it."""
    base = player_window(by, order)
    present = [s for s in stats if s in lines.columns]
    return lines.withColumns(
        {f"{s}_rolling_{w}": F.avg(s).over(base.rowsBetween(1 - w, 0)) for w in windows for s in present}
    )


def consistency_columns(value: str = "fantasy_points") -> dict[str, object]:
    """Aggregate expressions for the consistency profile of one player's values."""
    return {
        "games": F.count(value),
        "fp_mean": F.avg(value),
        "_sd": F.stddev_samp(value),
        "floor": F.percentile(value, 0.1),
        "ceiling": F.percentile(value, 0.9),
    }


def finish_consistency(df: DataFrame) -> DataFrame:
    score = F.when(F.col("fp_mean") == 0, F.lit(1.0)).otherwise(
        clip(F.lit(1.0) - safe_div("fp_std", "fp_mean"), 0.0, 1.0)
    )
    df = df.withColumn("fp_std", F.when(F.col("games") == 1, F.lit(0.0)).otherwise(F.col("_sd"))).drop("_sd")
    return df.withColumns(
        {
            "consistency_score": score,
            "upside_ratio": safe_div(F.col("ceiling") - F.col("fp_mean"), F.col("fp_mean")),
        }
    )


def consistency(lines: DataFrame, by: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """Per player: games, mean, sample std (0 for one line), consistency, p10 floor, p90 ceiling, upside."""
    exprs = consistency_columns(value)
    agg = lines.groupBy(by).agg(*[e.alias(k) for k, e in exprs.items()])
    return finish_consistency(agg).select(
        by, "games", "fp_mean", "fp_std", "consistency_score", "floor", "ceiling", "upside_ratio"
    )


def add_consistency_window(lines: DataFrame, by: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """The consistency profile as window aggregates, so it reuses the per-player partitioning."""
    whole = Window.partitionBy(by)
    exprs = consistency_columns(value)
    out = lines.withColumns({k: e.over(whole) for k, e in exprs.items()})
    return finish_consistency(out)


def trend_flag(rolling: F.Column, mean: F.Column, up: float = 1.05, down: float = 0.95) -> F.Column:
    return (
        F.when(rolling > mean * up, F.lit(1)).when(rolling < mean * down, F.lit(-1)).otherwise(F.lit(0)).cast("int")
    )


def add_trend(
    lines: DataFrame, by: str = "player_id", value: str = "fantasy_points", order: Sequence[str] = GAME_ORDER
) -> DataFrame:
    """``trend_3g``/``trend_5g``: rolling 3/5 mean against 1.05 and 0.95 times the player's mean."""
    base = player_window(by, order)
    mean = F.avg(value).over(Window.partitionBy(by))
    return lines.withColumns(
        {
            "trend_3g": trend_flag(F.avg(value).over(base.rowsBetween(-2, 0)), mean),
            "trend_5g": trend_flag(F.avg(value).over(base.rowsBetween(-4, 0)), mean),
        }
    )


def add_value_metrics(df: DataFrame, points: str = "fantasy_points", salary: str = "salary") -> DataFrame:
    """``points_per_dollar``, its pool z-score ``value_score``, and ``salary_tier`` from the salary median."""
    with_ppd = df.withColumn("points_per_dollar", safe_div(points, salary))
    pool = with_ppd.agg(
        F.avg("points_per_dollar").alias("_ppd_mean"), F.stddev_samp("points_per_dollar").alias("_ppd_sd")
    )
    median = exact_quantiles(df, [salary], [0.5], names=["_salary_median"]).agg(F.max("_salary_median").alias("_salary_median"))  # one row, also without salaries
    m = F.col("_salary_median")
    sal = F.col(salary).cast("double")
    tier = (
        F.when(sal.isNull() | (sal <= 0) | m.isNull(), F.lit(None).cast("string"))
        .when(sal <= m * 0.6, F.lit("budget"))
        .when(sal <= m, F.lit("mid"))
        .when(sal <= m * 1.4, F.lit("premium"))
        .otherwise(F.lit("elite"))
    )
    return (
        with_ppd.crossJoin(pool)
        .crossJoin(median)
        .withColumns(
            {
                "value_score": F.try_divide(F.col("points_per_dollar") - F.col("_ppd_mean"), F.col("_ppd_sd")),
                "salary_tier": tier,
            }
        )
        .drop("_ppd_mean", "_ppd_sd", "_salary_median")
    )


def add_ranks(df: DataFrame, value: str = "fantasy_points", group: str = "position") -> DataFrame:
    """``position_rank`` within the exact position text and ``overall_rank`` over everyone."""
    return percent_ranks(df, value, {"position_rank": [group], "overall_rank": []})


def player_features(logs: DataFrame, players: DataFrame) -> DataFrame:
    """Every player feature, in order, on the cleaned game log joined to player attributes.

    Rolling averages, consistency, trends, value and salary tier, then ranks of
    each line's fantasy points within the player's listed position and overall.
    """
    lines = latest_lines(logs)
    attrs = players.select(
        "player_id",
        F.col("name").alias("player_name"),
        F.col("position"),
        F.col("salary").alias("pool_salary"),
    )
    out = add_rolling_averages(lines)
    out = add_consistency_window(out)
    out = add_trend(out)
    out = out.join(attrs, "player_id", "left")
    # the ranks and the salary median read this twice more; write it instead of recomputing the windows
    ensure_checkpoint_dir(out.sparkSession)
    out = add_value_metrics(out.checkpoint())
    return add_ranks(out)
