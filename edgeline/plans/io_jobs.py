"""Storage jobs: CSV export, feature-set snapshots and catalog, checksums and game-log upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.operators.player import latest_lines, player_features
from edgeline.sources import featurestore as FS
from edgeline.sources.files import write_csv_export as export_csv
from edgeline.sources.tables import fresh_path, source_tag, store_path, table


def write_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the entries table as CSV files with a header; returns the files read back."""
    return export_csv(table(spark, tables_dir, "user_entries"), out_dir or fresh_path(spark, "exports", "user_entries"))


def feature_set_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-free fingerprint and row count of the game log."""
    return FS.content_checksum(table(spark, tables_dir, "player_game_logs"))


def feature_set_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live feature sets and their latest versions from the feature-store manifest."""
    return FS.catalog(table(spark, tables_dir, "feature_manifest"))


def feature_store_root(spark: SparkSession, tables_dir: str) -> str:
    return store_path(spark, "feature_store", source_tag(tables_dir))


def player_feature_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save the player features as a new version of ``player_features``; returns its manifest row."""
    feats = player_features(table(spark, tables_dir, "player_game_logs"), table(spark, tables_dir, "players"))
    row = FS.save_feature_set(feats, root or feature_store_root(spark, tables_dir), "player_features",
                              "player features over the cleaned game log")
    return row.select("feature_set", "version", "action", "n_rows", "n_cols", "checksum", "created_at")


GAME_LOG_KEY = ["game_id", "player_id"]
GAME_LOG_COLUMNS = [
    "game_id", "player_id", "stat_id", "team", "opponent", "game_date", "season", "min", "pts", "ast", "reb", "stl",
    "blk", "turnover", "fg_pct", "fg3_pct", "ft_pct", "salary", "fantasy_points", "updated_at",
]


def upsert_latest(spark: SparkSession, target_root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the target keyed by (game_id, player_id), keeping each key's latest line.

    The merge is a union with the current version followed by one ``max_by``
    aggregation per key, so it is idempotent and order-free: replaying a
    batch, or applying batches in any split or order, gives the same table.
    Each merge writes a new version folder (cutting the lineage); readers
    take the highest committed version.
    """
    versions = _versions(spark, target_root)
    current = spark.read.parquet(f"{target_root}/v{versions[-1]:08d}") if versions else None
    rows = batch.select(*GAME_LOG_COLUMNS)
    merged = latest_lines(rows if current is None else current.unionByName(rows), GAME_LOG_KEY).select(*GAME_LOG_COLUMNS)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{target_root}/v{nxt:08d}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[1:]))
    return sorted(out)


def game_log_upsert(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Apply the box-score log to a game-log table in two batches; returns the final table."""
    logs = table(spark, tables_dir, "player_game_logs")
    root = target_root or fresh_path(spark, "game_log")
    half = F.pmod(F.xxhash64("stat_id"), F.lit(2))
    upsert_latest(spark, root, logs.where(half == 1))
    return upsert_latest(spark, root, logs.where(half == 0))


GAME_LOG_UPSERT_SQL = f"""
SELECT {", ".join(GAME_LOG_COLUMNS)} FROM (SELECT DISTINCT * FROM player_game_logs)
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY updated_at DESC, stat_id DESC) = 1
"""

WRITE_CSV_EXPORT_SQL = "SELECT * FROM user_entries"

FEATURE_SET_CATALOG_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY feature_set ORDER BY created_at DESC, manifest_id DESC) AS back FROM feature_manifest),
d AS (SELECT feature_set, max((created_at, manifest_id)) AS last_del FROM feature_manifest WHERE action = 'delete' GROUP BY 1),
c AS (
  SELECT m.feature_set, count(*) AS latest_versions FROM feature_manifest m LEFT JOIN d USING (feature_set)
  WHERE m.action = 'save' AND (d.last_del IS NULL OR (m.created_at, m.manifest_id) > d.last_del) GROUP BY 1
)
SELECT o.feature_set, version, created_at, n_rows, n_cols, columns, description, path, coalesce(c.latest_versions, 0) AS latest_versions
FROM o LEFT JOIN c USING (feature_set) WHERE back = 1 AND action = 'save'
"""
