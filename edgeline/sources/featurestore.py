"""Versioned feature sets on shared storage, with an append-only manifest table.

A save writes the rows to ``{root}/sets/{name}/{version}`` (never over an
earlier version) and appends one manifest row with the column list, counts,
description, content checksum and time.  A delete appends a tombstone row
that retires every earlier version of the name; a later save revives it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeline.sources.tables import is_missing

MANIFEST_SCHEMA = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("description", T.StringType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("path", T.StringType()),
])

_MASK60 = (1 << 60) - 1
#: JSON text keeps milliseconds only, unless told otherwise.
MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def content_checksum(df: DataFrame) -> DataFrame:
    """``(n_rows, checksum)``: an order-free fingerprint of all rows.

    Each row is rendered as JSON (nulls omitted, so null and '' differ),
    hashed with MD5, and two 60-bit slices of the digest are summed as
    ``decimal(38,0)`` (no overflow); the sums modulo 2^60 form the hex text.
    Row order and partitioning do not change the sums; repeating a row adds
    its hash once more.
    """
    digest = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), MICROSECONDS))
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(38,0)")
    sums = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(part(1)), F.lit(0).cast("decimal(38,0)")).alias("_a"),
        F.coalesce(F.sum(part(16)), F.lit(0).cast("decimal(38,0)")).alias("_b"),
    )
    hexed = lambda c: F.lpad(F.lower(F.conv(F.pmod(F.col(c), F.lit(_MASK60 + 1).cast("decimal(38,0)")).cast("string"), 10, 16)), 15, "0")
    return sums.select("n_rows", F.concat(hexed("_a"), hexed("_b")).alias("checksum"))


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S") + "_" + uuid.uuid4().hex[:8]


def manifest_path(root: str) -> str:
    return f"{root}/manifest"


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _append(spark: SparkSession, root: str, row: dict) -> DataFrame:
    out = spark.createDataFrame([row], MANIFEST_SCHEMA)
    out.write.mode("append").parquet(manifest_path(root))
    return out


def save_feature_set(df: DataFrame, root: str, name: str, description: str = "") -> DataFrame:
    """Write a new immutable version of ``name`` and append its manifest row (returned)."""
    spark = df.sparkSession
    version = new_version()
    path = f"{root}/sets/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    stats = content_checksum(saved).first()
    row = {
        "manifest_id": time.time_ns(),
        "feature_set": name,
        "version": version,
        "action": "save",
        "created_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "n_rows": int(stats["n_rows"]),
        "n_cols": len(saved.columns),
        "columns": list(saved.columns),
        "description": description,
        "checksum": stats["checksum"],
        "path": path,
    }
    return _append(spark, root, row)


def delete_feature_set(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Append a tombstone retiring every saved version of ``name``."""
    row = {
        "manifest_id": time.time_ns(), "feature_set": name, "version": new_version(), "action": "delete",
        "created_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "n_rows": None, "n_cols": None,
        "columns": None, "description": "", "checksum": None, "path": f"{root}/sets/{name}",
    }
    return _append(spark, root, row)


def catalog(manifest: DataFrame) -> DataFrame:
    """Live feature sets with their latest entry and the number of saves since the last delete."""
    order = F.struct("created_at", "manifest_id")
    per_set = Window.partitionBy("feature_set")
    # a set's manifest rows: one per save or delete of that name
    marked = manifest.withColumn(
        "_last_delete", F.max(F.when(F.col("action") == "delete", order)).over(per_set)
    )
    live_saves = marked.where(
        (F.col("action") == "save") & (F.col("_last_delete").isNull() | (order > F.col("_last_delete")))
    )
    last = manifest.groupBy("feature_set").agg(F.max_by(F.struct(*manifest.columns), order).alias("_last"))
    counts = live_saves.groupBy("feature_set").agg(F.count(F.lit(1)).alias("latest_versions"))
    return (
        last.where(F.col("_last.action") == "save")
        .join(counts, "feature_set", "left")
        .select(
            "feature_set", "_last.version", "_last.created_at", "_last.n_rows", "_last.n_cols", "_last.columns",
            "_last.description", "_last.path", F.coalesce("latest_versions", F.lit(0)).alias("latest_versions"),
        )
    )


def load_feature_set(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Rows of the latest live version of ``name`` (or of ``version``); unknown or deleted names fail."""
    manifest = read_manifest(spark, root)
    live = catalog(manifest).where(F.col("feature_set") == name).collect()
    if not live:
        raise KeyError(f"no live feature set named {name!r}")
    if version is None:
        return spark.read.parquet(live[0]["path"])
    order = F.struct("created_at", "manifest_id")
    entries = manifest.where(F.col("feature_set") == name)
    last_delete = entries.where(F.col("action") == "delete").agg(F.max(order).alias("d")).first()["d"]
    hit = entries.where((F.col("action") == "save") & (F.col("version") == version))
    if last_delete is not None:
        hit = hit.where(order > F.struct(F.lit(last_delete["created_at"]), F.lit(last_delete["manifest_id"])))
    rows = hit.select("path").collect()
    if not rows:
        raise KeyError(f"feature set {name!r} has no live version {version!r}")
    return spark.read.parquet(rows[0]["path"])
