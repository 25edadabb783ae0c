"""Access to the platform's Parquet tables and to shared storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of ``{tables_dir}/{name}.parquet``; filters and projections push down."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def load_tables(spark: SparkSession, tables_dir: str, names: list[str], register: bool = False) -> dict[str, DataFrame]:
    """Several tables keyed by name, optionally registered as temporary views."""
    out = {n: table(spark, tables_dir, n) for n in names}
    if register:
        for n, df in out.items():
            df.createOrReplaceTempView(n)
    return out


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A session on one machine gets a temporary folder when neither is set; on
    a cluster that is an error, as executors wouldn't share such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edgeline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root; returns the checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared root, e.g. a model or feature store."""
    return "/".join([shared_root(spark), "edgeline", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique location under the shared root for one run's output."""
    return store_path(spark, *parts, uuid.uuid4().hex)


def source_tag(tables_dir: str) -> str:
    """Short, stable name for a tables folder, used to keep stores of different inputs apart."""
    import hashlib

    return hashlib.md5(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
