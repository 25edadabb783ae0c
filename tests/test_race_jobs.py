"""Race records against a plain reading of the same payloads, and deliveries made up for the tests."""

import json
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest

from edgeline.plans import feed_jobs, race_jobs
from test_feeds import _array_records, _latest

JOBS = {
    "position": (race_jobs.f1_positions, ["session_key", "driver_number", "date"], ["position"]),
    "pit": (race_jobs.f1_pit_stops, ["session_key", "driver_number", "date"], ["lap_number", "pit_duration"]),
    "intervals": (race_jobs.f1_intervals, ["session_key", "driver_number", "date"], ["gap_to_leader", "interval", "gap_text"]),
    "weather": (race_jobs.f1_weather, ["session_key", "date"], ["air_temperature", "track_temperature", "humidity", "pressure"]),
    "race_control": (race_jobs.f1_race_control, ["session_key", "date", "message"], ["category", "flag", "driver_number"]),
}


def read(rec, name):
    """A field as the jobs return it."""
    value = rec.get("gap_to_leader" if name == "gap_text" else name)
    if name == "date":
        return datetime.fromisoformat(value).astimezone(timezone.utc).replace(tzinfo=None)
    if name in ("gap_text", "gap_to_leader", "interval"):
        return value if isinstance(value, str) == (name == "gap_text") else None
    return value


@pytest.mark.parametrize("endpoint", JOBS)
def test_latest_records(spark, sf01, endpoint):
    job, keys, values = JOBS[endpoint]
    found = _latest((o, tuple(read(r, k) for k in keys), r) for o, r in _array_records(sf01, "f1", endpoint))
    want = {k: tuple(read(r, v) for v in values) for k, r in found.items()}
    rows = job(spark, sf01).collect()
    assert want and len(rows) == len(want)
    assert {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in rows} == want


def test_record_tables(spark, sf01, tmp_path):
    rows = race_jobs.f1_record_tables(spark, sf01, str(tmp_path / "out")).collect()
    total = Counter()
    for r in rows:
        total[r.record_type] += r.records
        assert r.first_at <= r.last_at and (r.drivers > 0 or r.record_type in ("weather", "race_control"))
    assert total == {name: spark.read.parquet(str(tmp_path / "out" / name)).count() for name in JOBS}


def test_stint_pace(spark, sf01):
    laps = feed_jobs.f1_laps(spark, sf01).where("lap_duration is not null").toPandas()
    rows = race_jobs.f1_stint_pace(spark, sf01).collect()
    stints = {(r.session_key, r.driver_number, r.stint_number): r for r in feed_jobs.f1_stints(spark, sf01).collect()}
    assert len(rows) == len(stints) and any(r.timed_laps > 1 for r in rows)
    for r in rows:
        s = stints[r.session_key, r.driver_number, r.stint_number]
        some = laps[(laps.session_key == r.session_key) & (laps.driver_number == r.driver_number) & laps.lap_number.between(s.lap_start or 0, s.lap_end or -1)]
        assert r.timed_laps == len(some)
        if len(some):
            assert (r.avg_lap, r.best_lap) == pytest.approx((some.lap_duration.mean(), some.lap_duration.min()))
        assert r.fade == (pytest.approx(np.polyfit(some.lap_number, some.lap_duration, 1)[0], abs=1e-6) if len(some) > 1 else None)


def test_driver_results(spark, sf01):
    sheets = {(r.session_key, r.driver_number): r for r in race_jobs.f1_driver_results(spark, sf01).collect()}
    places, laps, stops = (job(spark, sf01).toPandas() for job in (race_jobs.f1_positions, feed_jobs.f1_laps, race_jobs.f1_pit_stops))
    names = feed_jobs.f1_drivers(spark, sf01).toPandas()
    key = ["session_key", "driver_number"]
    assert set(sheets) == {k for t in (places, laps, stops, names) for k in t[key].itertuples(index=False, name=None)}
    assert sum(r.laps for r in sheets.values()) == len(laps) and sum(r.pit_stops for r in sheets.values()) == len(stops)
    for k, some in places.dropna().sort_values("date").groupby(key):
        first, last = some.position.iloc[0], some.position.iloc[-1]
        assert (sheets[k].first_position, sheets[k].last_position, sheets[k].places_gained) == (first, last, first - last)
    for k, some in stops.groupby(key):
        assert sheets[k].pit_time == pytest.approx(some.pit_duration.sum())


def test_standings(spark, sf01):
    games = feed_jobs.nba_games(spark, sf01).toPandas()
    games = games[(games.status == "Final") & ~games.postseason.eq(True) & games.season.notna() & games.home_score.notna() & games.visitor_score.notna() & (games.home_score != games.visitor_score)]
    played = {}
    for g in games.sort_values(["date", "game_id"], na_position="first").itertuples():
        for team, won in ((g.home_team, g.home_score > g.visitor_score), (g.visitor_team, g.visitor_score > g.home_score)):
            if team is not None:
                played.setdefault((g.season, team), []).append(won)
    rows = {(r.season, r.team): r for r in feed_jobs.nba_standings(spark, sf01).collect()}
    assert set(rows) == set(played) and rows
    for k, won in played.items():
        run = len(won) - next((i + 1 for i in reversed(range(len(won))) if won[i] != won[-1]), 0)
        assert (rows[k].wins, rows[k].losses, rows[k].streak) == (sum(won), len(won) - sum(won), run if won[-1] else -run)
        better = [r for r in rows.values() if (r.season, r.conference) == (k[0], rows[k].conference) and r.win_pct > rows[k].win_pct]
        assert rows[k].conference_rank == (len(better) + 1 if rows[k].conference else None)
