"""Alert tables: raising alerts from result rows, filtering with acknowledgements, summaries.

Alerts are rows ``(level, source, message, details map<string,string>,
created_at, acknowledged)`` appended to a table; acknowledgements are a
separate table of alert ids, joined as an anti or left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ["info", "warning", "critical"]


def normalise_level(c: Column) -> Column:
    return F.lower(F.trim(c))


def raise_alerts(rows: DataFrame, level: str, source: str, message: Column, details: dict[str, Column],
                 keep: list[str] = ()) -> DataFrame:
    """One alert per input row."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    pairs = []
    for k, v in details.items():
        pairs += [F.lit(k), v.cast("string")]
    return rows.select(
        *keep,
        F.lit(level).alias("level"),
        F.lit(source).alias("source"),
        message.alias("message"),
        F.create_map(*pairs).alias("details"),
        F.localtimestamp().alias("created_at"),
        F.lit(False).alias("acknowledged"),
    )


def append_alerts(alerts: DataFrame, path: str) -> None:
    alerts.write.mode("append").parquet(path)


def filter_alerts(alerts: DataFrame, acks: DataFrame, level: str | None = "warning",
                  unacknowledged_only: bool = True) -> DataFrame:
    """Alerts at ``level`` (trimmed, case-insensitive; None for all) with their acknowledgement state."""
    first_ack = acks.groupBy("alert_id").agg(F.min("acked_at").alias("first_acked_at"))
    out = alerts.withColumn("level", normalise_level(F.col("level")))
    if level is not None:
        out = out.where(F.col("level") == level.strip().lower())
    out = out.join(first_ack, "alert_id", "left").withColumn("acknowledged", F.col("first_acked_at").isNotNull())
    if unacknowledged_only:
        out = out.where(~F.col("acknowledged"))
    return out.select("alert_id", "level", "source", "message", "created_at", "acknowledged", "first_acked_at")


def summarise_alerts(alerts: DataFrame) -> DataFrame:
    """Count per level for info, warning and critical, zeros included."""
    counts = alerts.groupBy(normalise_level(F.col("level")).alias("level")).agg(F.count(F.lit(1)).alias("count"))
    levels = alerts.sparkSession.createDataFrame([(x,) for x in LEVELS], "level string")
    return levels.join(counts, "level", "left").select("level", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
