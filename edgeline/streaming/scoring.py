"""Streaming scoring of market rows with the stored calibrated market model.

Scoring needs no state across rows: each micro-batch is scored and written
under its batch id, so a replay after a stop overwrites its own output and
every market is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgeline.streaming.common import read_batches, run_to_completion, table_stream, write_batch

MARKET_SCHEMA = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("sport", T.StringType()),
    T.StructField("market_type", T.StringType()),
    T.StructField("bookmaker", T.StringType()),
    T.StructField("selection", T.StringType()),
    T.StructField("opening_line", T.DoubleType()),
    T.StructField("closing_line", T.DoubleType()),
    T.StructField("opening_odds", T.LongType()),
    T.StructField("closing_odds", T.LongType()),
    T.StructField("result", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
SCORE_SCHEMA = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])


def run_stream_scoring(spark: SparkSession, folder: str, out_root: str, checkpoint: str, score_batch,
                       file: str = "market_odds.parquet") -> DataFrame:
    """Score every landed market row with ``score_batch(df) -> scores`` and return the written scores."""
    stream = table_stream(spark, f"{folder}/{file}", MARKET_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_batch(batch).select(*SCORE_SCHEMA.fieldNames()), out_root, "scores", batch_id)

    run_to_completion(stream, handle, checkpoint, "market_scoring")
    return read_batches(spark, out_root, "scores", SCORE_SCHEMA).select(*SCORE_SCHEMA.fieldNames())
