"""Feed tables against a plain-Python reading of the same landed payloads."""

import json
import os

import pyarrow.parquet as pq
import pytest

from edgeline.plans import feed_jobs as FJ
from oracle import assert_same_rows


def _payloads(d, provider, endpoint):
    t = pq.read_table(os.path.join(d, "feed_payloads.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["provider"] != provider or r["endpoint"] != endpoint or r["http_status"] != 200:
            continue
        if r["payload_id"] in seen:
            continue
        seen.add(r["payload_id"])
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        out.append((r["fetched_at"], r["payload_id"], doc))
    return out


def _latest(items):
    best = {}
    for order, key, rec in items:
        if key not in best or order > best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}


def _array_records(d, provider, endpoint):
    for fetched, pid, doc in _payloads(d, provider, endpoint):
        if isinstance(doc, list):
            for pos, rec in enumerate(doc):
                if isinstance(rec, dict):
                    yield (fetched, pid, pos), rec


def _data_records(d, provider, endpoint):
    for fetched, pid, doc in _payloads(d, provider, endpoint):
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            if provider == "cricket" and doc.get("status") != "success":
                continue
            for pos, rec in enumerate(doc["data"]):
                if isinstance(rec, dict):
                    yield (fetched, pid, pos), rec


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@pytest.fixture(params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_laps(spark, tables):
    want = _latest(
        (o, (r.get("session_key"), r.get("driver_number"), r.get("lap_number")), r)
        for o, r in _array_records(tables, "f1", "laps")
    )
    got = {(r.session_key, r.driver_number, r.lap_number): r.lap_duration for r in FJ.f1_laps(spark, tables).collect()}
    want = {k: _num(r.get("lap_duration")) for k, r in want.items() if None not in k}
    assert got == want


def test_box_scores(spark, tables):
    want = _latest((o, r.get("id"), r) for o, r in _data_records(tables, "nba", "stats"))
    got = {r.stat_id: r for r in FJ.nba_box_scores(spark, tables).collect()}
    assert set(got) == {k for k in want if k is not None}
    for k, rec in want.items():
        g = rec.get("game")
        gid = g.get("id") if isinstance(g, dict) else g
        p = rec.get("player") or {}
        assert got[k].game_id == gid
        assert got[k].player_name == f"{p.get('first_name') or ''} {p.get('last_name') or ''}"
        assert got[k].pts == rec.get("pts")


def test_cricket_scores(spark, tables):
    want = _latest((o, r.get("id"), r) for o, r in _data_records(tables, "cricket", "currentMatches"))

    def fmt(entries, i):
        if not entries or len(entries) <= i or entries[i] is None:
            return ""
        e = entries[i]
        if not isinstance(e, dict):
            return e if isinstance(e, str) else json.dumps(e)
        if e.get("r") in (None, 0):
            return ""
        part = lambda v: "" if v is None else str(v)
        return f"{part(e.get('r'))}/{part(e.get('w'))} ({part(e.get('o'))} ov)"

    got = {r.match_id: r for r in FJ.cricket_matches(spark, tables).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        assert got[k].score_1 == fmt(rec.get("score"), 0)
        assert got[k].score_2 == fmt(rec.get("score"), 1)
        teams = rec.get("teams") or []
        assert got[k].team_1 == (teams[0] if len(teams) > 0 else None)


def test_odds_flatten(spark, tables):
    events = _latest((o, r.get("id"), r) for o, r in _array_records(tables, "odds", "odds"))
    want = sorted(
        (eid, bm.get("title"), mk.get("key"), oc.get("name"), _num(oc.get("price")))
        for eid, ev in events.items()
        for bm in ev.get("bookmakers") or []
        for mk in bm.get("markets") or []
        for oc in mk.get("outcomes") or []
    )
    got = sorted((r.event_id, r.bookmaker, r.market, r.selection, r.price) for r in FJ.odds_flatten(spark, tables).collect())
    assert got == want


def test_event_scores(spark, tables):
    events = _latest((o, r.get("id"), r) for o, r in _array_records(tables, "odds", "scores"))

    def score(ev, team):
        hits = [s.get("score") for s in ev.get("scores") or [] if s.get("name") == ev.get(team)]
        return hits[-1] if hits else None

    got = {r.event_id: (r.home_score, r.away_score) for r in FJ.event_scores(spark, tables).collect()}
    assert got == {k: (score(e, "home_team"), score(e, "away_team")) for k, e in events.items()}



@pytest.mark.parametrize("job,sql", [
    (FJ.odds_sports, FJ.ODDS_SPORTS_SQL),
    (FJ.nba_teams, FJ.NBA_TEAMS_SQL),
    (FJ.f1_laps, FJ.F1_LAPS_SQL),
    (FJ.nba_games, FJ.NBA_GAMES_SQL),
    (FJ.cricket_series, FJ.CRICKET_SERIES_SQL),
], ids=["odds_sports", "nba_teams", "f1_laps", "nba_games", "cricket_series"])
def test_feeds_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)
