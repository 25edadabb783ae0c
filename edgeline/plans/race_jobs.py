"""Formula 1 jobs over the records that sessions deliver many times: positions, pit stops, gaps, weather and messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.plans.feed_jobs import f1_drivers, f1_laps, f1_stints
from edgeline.sources import feeds as FD
from edgeline.sources.tables import fresh_path, table


def session_records(spark: SparkSession, tables_dir: str, endpoint: str, values: dict[str, Column], keys: dict[str, Column],
                    session_key: int | str | None, driver_number: int | None = None) -> DataFrame:
    """One row per session, date and ``keys`` with the ``values`` of its latest delivery.

    ``session_key`` is a number or 'latest', the largest one there is.
    """
    found = FD.records(table(spark, tables_dir, "feed_payloads"), "f1", endpoint, FD.SESSION_RECORDS[endpoint], raw=True)
    keys = {"session_key": F.col("rec.session_key"), **keys, "date": FD.iso_to_utc(F.col("rec.date"))}
    rows = FD.latest(found, list(keys.values()), list(keys)).select(*keys, *[v.alias(name) for name, v in values.items()])
    if session_key == "latest":
        rows = rows.join(rows.agg(F.max("session_key").alias("session_key")), "session_key")
    elif session_key is not None:
        rows = rows.where(F.col("session_key") == session_key)
    return rows if driver_number is None else rows.where(F.col("driver_number") == driver_number)


def _fields(*names: str) -> dict[str, Column]:
    return {n: F.col(f"rec.{n}") for n in names}


def f1_positions(spark: SparkSession, tables_dir: str, session_key: int | str | None = None, driver_number: int | None = None) -> DataFrame:
    """Track position of each driver over time."""
    return session_records(spark, tables_dir, "position", _fields("position"), _fields("driver_number"), session_key, driver_number)


def f1_pit_stops(spark: SparkSession, tables_dir: str, session_key: int | str | None = None, driver_number: int | None = None) -> DataFrame:
    """Pit stops of each driver with their length in seconds."""
    return session_records(spark, tables_dir, "pit", _fields("lap_number", "pit_duration"), _fields("driver_number"), session_key, driver_number)


def f1_intervals(spark: SparkSession, tables_dir: str, session_key: int | str | None = None, driver_number: int | None = None) -> DataFrame:
    """Gaps of each driver over time in seconds; a gap delivered as text, such as that of a lapped car, is in ``gap_text``."""
    text = F.when(F.col("rec.gap_to_leader").isNull(), F.get_json_object("rec.raw", "$.gap_to_leader"))
    values = _fields("gap_to_leader", "interval") | {"gap_text": text}
    return session_records(spark, tables_dir, "intervals", values, _fields("driver_number"), session_key, driver_number)


def f1_weather(spark: SparkSession, tables_dir: str, session_key: int | str | None = None) -> DataFrame:
    """Weather readings of each session."""
    names = [f.name for f in FD.SESSION_RECORDS["weather"].fields if f.name not in ("session_key", "date")]
    return session_records(spark, tables_dir, "weather", _fields(*names), {}, session_key)


def f1_race_control(spark: SparkSession, tables_dir: str, session_key: int | str | None = None, driver_number: int | None = None) -> DataFrame:
    """Race-control messages of each session; records without a message count as one message."""
    values = _fields("message", "category", "flag", "driver_number")
    rows = session_records(spark, tables_dir, "race_control", values, {"about": F.struct("rec.message")}, session_key, driver_number)
    return rows.select("session_key", "date", *values)


def f1_record_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, session_key: int | str | None = None,
                     driver_number: int | None = None) -> DataFrame:
    """Write the five record types as tables under ``out_dir`` and return what each holds of every session."""
    root = out_dir or fresh_path(spark, "feeds", "f1_records")
    jobs = {"position": f1_positions, "pit": f1_pit_stops, "intervals": f1_intervals, "race_control": f1_race_control}
    tables = {name: job(spark, tables_dir, session_key, driver_number) for name, job in jobs.items()}
    tables["weather"] = f1_weather(spark, tables_dir, session_key)
    parts = []
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")
        rows = spark.read.schema(rows.schema).parquet(f"{root}/{name}")
        driver = F.col("driver_number") if "driver_number" in rows.columns else F.lit(None)
        parts.append(rows.groupBy(F.lit(name).alias("record_type"), "session_key").agg(
            F.count("*").alias("records"), F.count_distinct(driver).alias("drivers"), F.min("date").alias("first_at"), F.max("date").alias("last_at")))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def f1_stint_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and best lap of every tyre stint, and by how many seconds its laps get slower from one to the next."""
    stints = f1_stints(spark, tables_dir).drop("laps")
    driver = ["session_key", "driver_number"]
    laps = f1_laps(spark, tables_dir).where(F.col("lap_duration").isNotNull())
    driven = stints.join(laps, driver).where(F.col("lap_number").between(F.col("lap_start"), F.col("lap_end")))
    pace = driven.groupBy(*driver, "stint_number").agg(
        F.count("*").alias("timed_laps"), F.avg("lap_duration").alias("avg_lap"), F.min("lap_duration").alias("best_lap"),
        F.regr_slope("lap_duration", "lap_number").alias("fade"))
    found = stints.join(pace, [*driver, "stint_number"], "left")
    return found.select(*driver, "stint_number", "compound", F.coalesce("timed_laps", F.lit(0)).alias("timed_laps"), "avg_lap", "best_lap", "fade")


def f1_driver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained, lap pace and pit stops of every driver in every session that any of these feeds knows them from."""
    driver = ["session_key", "driver_number"]
    names = f1_drivers(spark, tables_dir).select(*driver, "full_name", "team_name")
    places = f1_positions(spark, tables_dir).groupBy(*driver).agg(*[
        f("position", F.when(F.col("position").isNotNull(), F.col("date"))).alias(name) for name, f in (("first_position", F.min_by), ("last_position", F.max_by))])
    laps = f1_laps(spark, tables_dir).groupBy(*driver).agg(F.count("*").alias("laps"), F.min("lap_duration").alias("best_lap"), F.avg("lap_duration").alias("avg_lap"))
    stops = f1_pit_stops(spark, tables_dir).groupBy(*driver).agg(F.count("*").alias("pit_stops"), F.sum("pit_duration").alias("pit_time"))
    found = names.join(places, driver, "full").join(laps, driver, "full").join(stops, driver, "full")
    return found.select(
        *driver, "full_name", "team_name", "first_position", "last_position", (F.col("first_position") - F.col("last_position")).alias("places_gained"),
        F.coalesce("laps", F.lit(0)).alias("laps"), "best_lap", "avg_lap", F.coalesce("pit_stops", F.lit(0)).alias("pit_stops"), F.coalesce("pit_time", F.lit(0.0)).alias("pit_time"))
