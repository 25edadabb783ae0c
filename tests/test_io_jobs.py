import json

import pytest
from pyspark.sql import functions as F

from edgeline.plans import io_jobs as IJ
from edgeline.sources import featurestore as FS
from edgeline.sources.files import read_json
from oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (IJ.write_csv_export, IJ.WRITE_CSV_EXPORT_SQL),
    (IJ.game_log_upsert, IJ.GAME_LOG_UPSERT_SQL),
    (IJ.feature_set_catalog, IJ.FEATURE_SET_CATALOG_SQL),
], ids=["write_csv_export", "game_log_upsert", "feature_set_catalog"])
def test_io_matches_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_checksum_is_order_free_and_sensitive(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/player_game_logs.parquet")
    a = FS.content_checksum(logs).first()
    b = FS.content_checksum(logs.repartition(7).orderBy(F.rand(3))).first()
    assert a == b
    more = FS.content_checksum(logs.unionByName(logs.limit(1))).first()
    assert more["checksum"] != a["checksum"] and more["n_rows"] == a["n_rows"] + 1
    x = spark.createDataFrame([(None,), ("",)], "s string")
    y = spark.createDataFrame([("",), ("",)], "s string")
    assert FS.content_checksum(x).first()["checksum"] != FS.content_checksum(y).first()["checksum"]


def test_upsert_is_idempotent_and_split_free(spark, sf001, tmp_path):
    logs = spark.read.parquet(f"{sf001}/player_game_logs.parquet")
    once = IJ.upsert_latest(spark, str(tmp_path / "a"), logs)
    half = F.pmod(F.xxhash64("stat_id"), F.lit(2))
    IJ.upsert_latest(spark, str(tmp_path / "b"), logs.where(half == 0))
    twice = IJ.upsert_latest(spark, str(tmp_path / "b"), logs.where(half == 1))
    again = IJ.upsert_latest(spark, str(tmp_path / "b"), logs)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert again.exceptAll(twice).count() == 0 and again.count() == twice.count()


def test_feature_store_round_trip(spark, sf001, tmp_path):
    root = str(tmp_path / "fs")
    users = spark.read.parquet(f"{sf001}/user_profiles.parquet")
    first = FS.save_feature_set(users, root, "users_snapshot").first()
    FS.save_feature_set(users.where(F.col("win_rate") > 0.5), root, "users_snapshot")
    FS.save_feature_set(users, root, "scratch")
    FS.delete_feature_set(spark, root, "scratch")
    latest = FS.load_feature_set(spark, root, "users_snapshot")
    assert latest.count() == users.where(F.col("win_rate") > 0.5).count()
    assert FS.load_feature_set(spark, root, "users_snapshot", first["version"]).exceptAll(users).count() == 0
    for bad in (lambda: FS.load_feature_set(spark, root, "scratch"),
                lambda: FS.load_feature_set(spark, root, "nope"),
                lambda: FS.load_feature_set(spark, root, "users_snapshot", "19990101_000000_x")):
        with pytest.raises(KeyError):
            bad()


def test_column_maps_are_joined_by_position(spark, tmp_path):
    """Positions repeat between files, a field may be absent, and no cell is sought in its column's whole map."""
    files = [{"id": {"0": 1, "1": 2}, "name": {"1": "b"}}, {"id": {"0": 3}, "name": {"0": None, "1": "d"}}]
    for i, columns in enumerate(files):
        (tmp_path / f"{i}.json").write_text(json.dumps(columns))
    schema = spark.createDataFrame([], "id long, name string").schema
    rows = read_json(spark, str(tmp_path), schema, "columns")
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, None), (2, "b"), (3, None), (None, "d")]
    assert "][_pos" not in rows._jdf.queryExecution().optimizedPlan().toString()
