"""Hourly drift monitoring of entry scores against a fixed baseline, as a stream.

The baseline decile edges are computed once from the batch table. The stream drops repeated entry ids with stateful
de-duplication, so repeats and replays count once. Each micro-batch adds its counts per hour and bin, then recomputes all hours
of the days it touched: late rows land in their own hour, whatever their arrival. Results and alerts are one table keyed by day,
in which a touched day replaces its former rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeline.operators.drift import SHARE_FLOOR, bin_index, psi_status
from edgeline.streaming.common import read_batches, run_to_completion, table_stream, write_batch

ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("contest_id", T.LongType()),
    T.StructField("lineup", T.StringType()),
    T.StructField("total_score", T.DoubleType()),
    T.StructField("payout", T.DoubleType()),
    T.StructField("entry_time", T.TimestampNTZType()),
    T.StructField("rank", T.LongType()),
])
COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("batch", T.IntegerType()),
])
RESULT_SCHEMA = "window_start timestamp_ntz, n bigint, psi double, status string, drifted boolean"


def hour_start(ts):
    """Start of the tumbling one-hour window holding a zone-less timestamp."""
    return F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:00:00"))


def window_psi(counts: DataFrame, ref_shares: list[float]) -> DataFrame:
    """PSI per window from ``(window_start, bin, cnt)`` counts; ``bin`` null is outside the edges."""
    nb = len(ref_shares)
    per = counts.groupBy("window_start").agg(
        F.sum("cnt").alias("n"),
        *[F.sum(F.when(F.col("bin") == i, F.col("cnt")).otherwise(0)).alias(f"_c{i}") for i in range(nb)],
    )
    terms = []
    for i, r in enumerate(ref_shares):
        c = F.greatest(F.col(f"_c{i}") / F.col("n"), F.lit(SHARE_FLOOR))
        terms.append((c - F.lit(r)) * F.log(c / F.lit(r)))
    psi = sum(terms, F.lit(0.0)) if nb else F.lit(0.0)
    return per.select(
        "window_start", F.col("n").cast("bigint"), psi.alias("psi")
    ).withColumns({"status": psi_status(F.col("psi")), "drifted": F.col("psi") >= 0.1})


def baseline_shares(spark: SparkSession, edges: list[float], reference: DataFrame) -> list[float]:
    if len(edges) < 2:
        return []
    counts = {r["bin"]: r["cnt"] for r in reference.groupBy(bin_index(F.col("total_score"), edges).alias("bin"))
              .agg(F.count(F.lit(1)).alias("cnt")).collect()}
    n = sum(counts.values())
    return [max(counts.get(i, 0) / n, SHARE_FLOOR) for i in range(len(edges) - 1)]


def with_alerts(hours: DataFrame) -> DataFrame:
    """Add ``alert``, a warning for each drifted hour and null for the others."""
    start = F.col("window_start").cast("string")
    details = F.create_map(F.lit("window_start"), start, F.lit("psi"), F.col("psi").cast("string"), F.lit("n"), F.col("n").cast("string"))
    message = F.concat(F.lit("Entry score drift in hour "), start, F.lit(": PSI "), F.format_number("psi", 3))
    alert = F.struct(F.lit("warning").alias("level"), F.lit("drift_monitor").alias("source"), message.alias("message"),
                     details.alias("details"), F.localtimestamp().alias("created_at"))
    return hours.withColumn("alert", F.when(F.col("drifted"), alert))


def monitor_batch(spark: SparkSession, out_root: str, edges: list[float], ref: list[float]):
    """Add a batch's counts, then replace the hours of every day that it touches, with their alerts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = batch.where(F.col("total_score").isNotNull())
        counts = scored.groupBy(
            hour_start(F.col("entry_time")).alias("window_start"),
            bin_index(F.col("total_score"), edges).alias("bin"),
        ).agg(F.count(F.lit(1)).alias("cnt"))
        write_batch(counts, out_root, "counts", batch_id)
        day = F.to_date("window_start")
        written = read_batches(spark, out_root, "counts", COUNT_SCHEMA).withColumn("day", day)
        touched = written.where(F.col("batch") == batch_id).select("day").distinct()
        hours = with_alerts(window_psi(written.join(touched, "day", "left_semi"), ref)).withColumn("day", day)
        hours.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out_root}/hours")

    return handle


def drift_hours(spark: SparkSession, out_root: str) -> DataFrame:
    """All hours monitored so far, each with its current alert or null."""
    none = with_alerts(spark.createDataFrame([], RESULT_SCHEMA))
    return read_batches(spark, out_root, "hours", none.schema).drop("day")


def drift_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts in force: one for each hour that drifts, however many batches brought its entries."""
    return drift_hours(spark, out_root).where(F.col("alert").isNotNull()).select("alert.*")


def run_drift_monitor(spark: SparkSession, folder: str, out_root: str, checkpoint: str, edges: list[float],
                      reference: DataFrame, cutoff: str, file: str = "user_entries.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream entries from ``cutoff`` on, maintain hourly bin counts and alerts; return PSI per hour."""
    ref = baseline_shares(spark, edges, reference)
    stream = table_stream(spark, f"{folder}/{file}", ENTRY_SCHEMA, max_files_per_trigger).where(
        F.col("entry_time") >= F.lit(cutoff).cast("timestamp_ntz")).dropDuplicates(["entry_id"])
    run_to_completion(stream, monitor_batch(spark, out_root, edges, ref), checkpoint, "drift_monitor")
    return drift_hours(spark, out_root).drop("alert")
