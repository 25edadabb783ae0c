"""Typed tables from landed F1, cricket, basketball and odds feed payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeline.functions.columns import number
from edgeline.sources import feeds as FD
from edgeline.sources.tables import fresh_path, table


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_payloads")


def _latest(spark, tables_dir, provider, endpoint, schema, keys, shape=FD.ARRAY):
    recs = FD.records(_payloads(spark, tables_dir), provider, endpoint, schema, shape)
    return FD.latest(recs, [F.col(f"rec.{k}") for k in keys], list(keys))


def f1_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session and driver number, flagging the latest session."""
    out = _latest(spark, tables_dir, "f1", "drivers", FD.F1_DRIVER, ["session_key", "driver_number"])
    top = out.agg(F.max("session_key").alias("_top"))
    fields = ["broadcast_name", "full_name", "name_acronym", "team_name", "team_colour", "country_code"]
    return out.crossJoin(top).select(
        "session_key", "driver_number", *[F.col(f"rec.{f}").alias(f) for f in fields],
        (F.col("session_key") == F.col("_top")).alias("latest_session"),
    )


def f1_season_calendar(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Meetings of one season with the six calendar columns."""
    out = _latest(spark, tables_dir, "f1", "meetings", FD.F1_MEETING, ["meeting_key"])
    return out.where(F.col("rec.year") == year).select(
        "meeting_key", "rec.meeting_name", "rec.meeting_official_name", "rec.location", "rec.country_name",
        FD.iso_to_utc(F.col("rec.date_start")).alias("date_start"), "rec.year",
    )


def f1_sessions(spark: SparkSession, tables_dir: str, meeting_key: int | None = None,
                session_type: str | None = None, year: int | None = None) -> DataFrame:
    """One row per session, with optional equality filters."""
    out = _latest(spark, tables_dir, "f1", "sessions", FD.F1_SESSION, ["session_key"]).select(
        "session_key", "rec.meeting_key", "rec.session_name", "rec.session_type",
        FD.iso_to_utc(F.col("rec.date_start")).alias("date_start"), "rec.year",
    )
    for col, val in (("meeting_key", meeting_key), ("session_type", session_type), ("year", year)):
        if val is not None:
            out = out.where(F.col(col) == val)
    return out


def f1_laps(spark: SparkSession, tables_dir: str, session_key: int | None = None,
            driver_number: int | None = None, lap_number: int | None = None) -> DataFrame:
    """Lap times per session, driver and lap; unparsable durations are null."""
    out = _latest(spark, tables_dir, "f1", "laps", FD.F1_LAP, ["session_key", "driver_number", "lap_number"]).select(
        "session_key", "driver_number", "lap_number", number("rec.lap_duration").alias("lap_duration")
    )
    for col, val in (("session_key", session_key), ("driver_number", driver_number), ("lap_number", lap_number)):
        if val is not None:
            out = out.where(F.col(col) == val)
    return out


def f1_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tyre stints per session and driver."""
    out = _latest(spark, tables_dir, "f1", "stints", FD.F1_STINT, ["session_key", "driver_number", "stint_number"])
    return out.select(
        "session_key", "driver_number", "stint_number", "rec.compound", "rec.lap_start", "rec.lap_end",
        (F.col("rec.lap_end") - F.col("rec.lap_start") + 1).cast("int").alias("laps"),
    )


SESSION_RECORD_TYPES = {
    "position": FD.F1_POSITION,
    "pit": FD.F1_PIT,
    "intervals": FD.F1_INTERVAL,
    "weather": FD.F1_WEATHER,
    "race_control": FD.F1_RACE_CONTROL,
}


def f1_session_record_table(payloads: DataFrame, endpoint: str) -> DataFrame:
    """One typed table per record type; repeated payloads count once, every record of a payload kept."""
    schema = SESSION_RECORD_TYPES[endpoint]
    recs = FD.records(payloads, "f1", endpoint, schema)
    cols = [f.name for f in schema.fields]
    out = recs.select("payload_id", "pos", *[F.col(f"rec.{c}").alias(c) for c in cols])
    if "date" in cols:
        out = out.withColumn("date", FD.iso_to_utc(F.col("date")))
    for c in ("pit_duration", "gap_to_leader", "interval"):
        if c in cols:
            out = out.withColumn(c, F.col(c).try_cast("double"))
    return out


def f1_session_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positions, pit stops, intervals, weather and race control as typed tables.

    Each table is written under ``out_dir``; the returned rows count records
    per type and session.
    """
    payloads = _payloads(spark, tables_dir)
    root = out_dir or fresh_path(spark, "feeds", "f1_session_records")
    parts = []
    for endpoint in SESSION_RECORD_TYPES:
        t = f1_session_record_table(payloads, endpoint)
        t.write.mode("overwrite").parquet(f"{root}/{endpoint}")
        parts.append(
            t.groupBy("session_key").agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(endpoint).alias("record_type"), "session_key", "records"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def f1_average_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lap time per driver in each session, fastest first."""
    laps = f1_laps(spark, tables_dir).where(F.col("lap_duration").isNotNull())
    avg = laps.groupBy("session_key", "driver_number").agg(
        F.avg("lap_duration").alias("avg_lap_duration"), F.count(F.lit(1)).alias("laps")
    )
    w = Window.partitionBy("session_key").orderBy("avg_lap_duration", "driver_number")
    return avg.withColumn("speed_rank", F.row_number().over(w).cast("int"))


def f1_drivers_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers per team in each session after removing repeated driver numbers."""
    drivers = f1_drivers(spark, tables_dir).where(F.col("team_name").isNotNull())
    return drivers.groupBy("session_key", "team_name").agg(F.count(F.lit(1)).alias("drivers"))


def cricket_matches(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Current matches with teams and formatted innings; failed envelopes go to a rejects table."""
    payloads = _payloads(spark, tables_dir)
    base = FD.landed(payloads, "cricket", "currentMatches")
    status = F.from_json("body", "struct<status:string>")["status"]
    rejected = base.where(F.coalesce(status, F.lit("")) != "success").select(
        "payload_id", "fetched_at",
        F.when(status.isNull(), F.lit("invalid JSON or no status")).otherwise(F.concat(F.lit("status "), status)).alias("reason"),
    )
    rejected.write.mode("append").parquet(rejects_path or fresh_path(spark, "rejects", "cricket_matches"))
    out = _latest(spark, tables_dir, "cricket", "currentMatches", FD.CRICKET_MATCH, ["id"], FD.SUCCESS)
    r = "rec"
    return out.select(
        F.col("id").alias("match_id"), f"{r}.name", f"{r}.status", f"{r}.venue", f"{r}.date",
        F.col(f"{r}.dateTimeGMT").alias("date_time_gmt"), F.col(f"{r}.matchType").alias("match_type"),
        f"{r}.series_id", F.col(f"{r}.matchStarted").alias("match_started"),
        F.col(f"{r}.matchEnded").alias("match_ended"),
        F.get(F.col(f"{r}.teams"), 0).alias("team_1"), F.get(F.col(f"{r}.teams"), 1).alias("team_2"),
        FD.innings_text(F.get(F.col(f"{r}.score"), 0)).alias("score_1"),
        FD.innings_text(F.get(F.col(f"{r}.score"), 1)).alias("score_2"),
    )


def cricket_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cricket series with match counts by format, absent counts as 0."""
    out = _latest(spark, tables_dir, "cricket", "series", FD.CRICKET_SERIES, ["id"], FD.SUCCESS)
    counts = ["odi", "t20", "test", "squads", "matches"]
    return out.select(
        F.col("id").alias("series_id"), "rec.name", F.col("rec.startDate").alias("start_date"),
        F.col("rec.endDate").alias("end_date"),
        *[F.coalesce(F.col(f"rec.{c}"), F.lit(0)).cast("int").alias(c) for c in counts],
    )


def cricket_players(spark: SparkSession, tables_dir: str, search: str = "ka") -> DataFrame:
    """Players whose name contains ``search``, ignoring case."""
    out = _latest(spark, tables_dir, "cricket", "players_search", FD.CRICKET_PLAYER, ["id"], FD.SUCCESS)
    res = out.select(F.col("id").alias("player_id"), "rec.name", "rec.country")
    if search:
        res = res.where(F.translate(F.lower(F.upper("name")), "ς", "σ").contains(search.upper().lower().replace("ς", "σ")))
    return res


def cricket_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schemaless match-info object per match id, as JSON text."""
    base = FD.landed(_payloads(spark, tables_dir), "cricket", "match_info")
    env = F.when(F.ltrim("body").startswith("{"), F.from_json("body", "struct<status:string,data:string>"))
    docs = base.withColumn("_env", env).where(
        (F.col("_env.status") == "success") & F.ltrim(F.col("_env.data")).startswith("{")
    ).select("payload_id", "fetched_at", F.lit(0).alias("pos"), F.col("_env.data").alias("rec"))
    keyed = docs.withColumn("_id", F.get_json_object("rec", "$.id"))
    out = FD.latest(keyed, ["_id"], ["match_id"])
    return out.select("match_id", "payload_id", F.col("rec").alias("detail"))


def nba_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _latest(spark, tables_dir, "nba", "teams", FD.NBA_TEAM, ["id"], FD.DATA)
    return out.select(F.col("id").alias("team_id"), "rec.full_name", "rec.abbreviation", "rec.conference", "rec.division")


def nba_players(spark: SparkSession, tables_dir: str, search: str | None = None) -> DataFrame:
    """Players with draft data and their team lifted from the nullable nested team object."""
    out = _latest(spark, tables_dir, "nba", "nba_players", FD.NBA_PLAYER, ["id"], FD.DATA)
    fields = ["first_name", "last_name", "position", "height", "weight", "jersey_number", "college", "country",
              "draft_year", "draft_round", "draft_number"]
    res = out.select(
        F.col("id").alias("player_id"), *[F.col(f"rec.{f}").alias(f) for f in fields],
        F.col("rec.team.full_name").alias("team_name"), F.col("rec.team.abbreviation").alias("team_abbreviation"),
        F.col("rec.team.conference").alias("conference"), F.col("rec.team.division").alias("division"),
    )
    if search:
        q = search.lower()
        res = res.where(F.lower("first_name").contains(q) | F.lower("last_name").contains(q))
    return res


def nba_games(spark: SparkSession, tables_dir: str, dates: Sequence[str] | None = None,
              seasons: Sequence[int] | None = None, team_ids: Sequence[int] | None = None) -> DataFrame:
    """Games with home and visitor names and scores, with optional list filters."""
    out = _latest(spark, tables_dir, "nba", "games", FD.NBA_GAME, ["id"], FD.DATA)
    if team_ids:
        out = out.where(F.col("rec.home_team.id").isin(list(team_ids)) | F.col("rec.visitor_team.id").isin(list(team_ids)))
    res = out.select(
        F.col("id").alias("game_id"), "rec.date", "rec.season", "rec.status", "rec.period", "rec.time",
        F.col("rec.home_team.full_name").alias("home_team"), F.col("rec.home_team_score").alias("home_score"),
        F.col("rec.visitor_team.full_name").alias("visitor_team"),
        F.col("rec.visitor_team_score").alias("visitor_score"), "rec.postseason",
    )
    if dates:
        res = res.where(F.col("date").isin(list(dates)))
    if seasons:
        res = res.where(F.col("season").isin(list(seasons)))
    return res


def nba_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses, points, streak and conference rank of every team per season, from final games outside the playoffs."""
    games = nba_games(spark, tables_dir).where("status = 'Final' and not coalesce(postseason, false) and season is not null and home_score <> visitor_score")
    sides = F.array(*[
        F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_score").alias("scored"), F.col(f"{other}_score").alias("conceded"))
        for own, other in (("home", "visitor"), ("visitor", "home"))])
    played = games.select("season", "date", "game_id", F.inline(sides)).where(F.col("team").isNotNull()).withColumn("won", F.col("scored") > F.col("conceded"))
    latest = Window.partitionBy("season", "team").orderBy(F.desc_nulls_last("date"), F.desc("game_id"))  # one team's games of one season
    played = played.withColumn("last_won", F.first("won").over(latest))
    played = played.withColumn("changed", F.count_if(F.col("won") != F.col("last_won")).over(latest))
    streak = F.count_if(F.col("changed") == 0) * F.when(F.first("last_won"), 1).otherwise(-1)
    standings = played.groupBy("season", "team").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"), F.avg("scored").alias("points_for"),
        F.avg("conceded").alias("points_against"), streak.cast("int").alias("streak"))
    conferences = nba_teams(spark, tables_dir).groupBy(F.col("full_name").alias("team")).agg(F.min_by("conference", "team_id").alias("conference"))
    ranked = standings.join(conferences, "team", "left").withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))
    rank = F.rank().over(Window.partitionBy("season", "conference").orderBy(F.desc("win_pct")))  # the teams of one conference
    return ranked.select("season", "team", "conference", "wins", "losses", "win_pct", "points_for", "points_against", "streak",
                         F.when(F.col("conference").isNotNull(), rank).alias("conference_rank"))


def nba_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player box-score lines; the game may be delivered as an object or a bare id."""
    out = _latest(spark, tables_dir, "nba", "stats", FD.NBA_STAT, ["id"], FD.DATA)
    game = F.col("rec.game")
    game_id = F.coalesce(F.get_json_object(game, "$.id"), F.when(~F.ltrim(game).startswith("{"), game)).try_cast("bigint")
    name = F.concat(F.coalesce(F.col("rec.player.first_name"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("rec.player.last_name"), F.lit("")))
    return out.select(
        F.col("id").alias("stat_id"), name.alias("player_name"), F.col("rec.player.id").alias("player_id"),
        F.col("rec.team.full_name").alias("team"), game_id.alias("game_id"), F.col("rec.min").alias("min"),
        *[F.col(f"rec.{c}").alias(c) for c in FD.BOX_INTS[:6]],
        *[F.col(f"rec.{c}").alias(c) for c in FD.BOX_PCTS],
        *[F.col(f"rec.{c}").alias(c) for c in FD.BOX_INTS[6:]],
    )


def odds_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event, bookmaker, market and outcome of each event's latest payload."""
    out = _latest(spark, tables_dir, "odds", "odds", FD.ODDS_EVENT, ["id"])
    bm = out.select(F.col("id").alias("event_id"), "rec", F.explode("rec.bookmakers").alias("bm"))
    mk = bm.select("*", F.explode("bm.markets").alias("mk"))
    oc = mk.select("*", F.explode("mk.outcomes").alias("oc"))
    return oc.select(
        "event_id", F.col("rec.sport_key").alias("sport"), F.col("rec.home_team").alias("home_team"),
        F.col("rec.away_team").alias("away_team"), F.col("rec.commence_time").alias("commence_time"),
        F.col("bm.title").alias("bookmaker"), F.col("mk.key").alias("market"), F.col("oc.name").alias("selection"),
        F.col("oc.price").alias("price"), F.col("oc.point").alias("point"),
    )


SPORT_KEYS = {
    "nba": "basketball_nba",
    "nfl": "americanfootball_nfl",
    "mlb": "baseball_mlb",
    "nhl": "icehockey_nhl",
    "epl": "soccer_epl",
    "cricket_ipl": "cricket_ipl",
    "cricket_test": "cricket_test_match",
    "cricket_odi": "cricket_odi",
    "cricket_t20": "cricket_international_t20",
    "mma": "mma_mixed_martial_arts",
}


def odds_for_sport(spark: SparkSession, tables_dir: str, sport: str = "nba", markets: str = "h2h") -> DataFrame:
    """Odds of one sport, by its short name or its key in the feed, for a comma-separated list of markets."""
    wanted = [m.strip() for m in markets.split(",")]
    return odds_flatten(spark, tables_dir).where((F.col("sport") == SPORT_KEYS.get(sport, sport)) & F.col("market").isin(wanted))


def event_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest home and away score per event, matched by team name (last matching entry wins)."""
    out = _latest(spark, tables_dir, "odds", "scores", FD.ODDS_SCORE, ["id"])
    scores = F.coalesce(F.col("rec.scores"), F.array().cast(FD.ODDS_SCORE["scores"].dataType))

    def side(team: str):
        hits = F.filter(scores, lambda e: e["name"] == F.col(f"rec.{team}"))
        return F.try_element_at(hits, F.lit(-1))["score"]

    return out.select(
        F.col("id").alias("event_id"), F.col("rec.sport_key").alias("sport"), "rec.home_team", "rec.away_team",
        "rec.commence_time", "rec.completed", side("home_team").alias("home_score"),
        side("away_team").alias("away_score"),
    )


def odds_sports(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _latest(spark, tables_dir, "odds", "sports", FD.ODDS_SPORT, ["key"])
    return out.select(F.col("key").alias("sport_key"), "rec.title", "rec.active")


def _landed_records_sql(provider: str, endpoint: str, array_path: str) -> str:
    """SQL for the object records of each valid payload of one endpoint, with their position."""
    return f"""
pl AS (
  SELECT * FROM feed_payloads
  WHERE provider = '{provider}' AND endpoint = '{endpoint}' AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) = 1
),
ok AS (SELECT payload_id, fetched_at, json_extract(body, '{array_path}') AS arr FROM pl WHERE json_valid(body)),
items AS (
  SELECT payload_id, fetched_at, i AS pos, json_extract(arr, '$[' || i || ']') AS rec
  FROM ok, range(CAST(coalesce(json_array_length(arr), 0) AS BIGINT)) t(i)
  WHERE json_type(arr) = 'ARRAY'
),
recs AS (SELECT * FROM items WHERE json_type(rec) = 'OBJECT')"""


ODDS_SPORTS_SQL = f"""
WITH {_landed_records_sql("odds", "sports", "$")}
SELECT rec->>'key' AS sport_key, rec->>'title' AS title, TRY_CAST(rec->>'active' AS BOOLEAN) AS active
FROM recs WHERE rec->>'key' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec->>'key' ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""

NBA_TEAMS_SQL = f"""
WITH {_landed_records_sql("nba", "teams", "$.data")}
SELECT TRY_CAST(rec->>'id' AS BIGINT) AS team_id, rec->>'full_name' AS full_name, rec->>'abbreviation' AS abbreviation,
  rec->>'conference' AS conference, rec->>'division' AS division
FROM recs WHERE TRY_CAST(rec->>'id' AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(rec->>'id' AS BIGINT) ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""

F1_LAPS_SQL = f"""
WITH {_landed_records_sql("f1", "laps", "$")},
k AS (
  SELECT *, TRY_CAST(rec->>'session_key' AS BIGINT) AS session_key, TRY_CAST(rec->>'driver_number' AS INTEGER) AS driver_number,
    TRY_CAST(rec->>'lap_number' AS INTEGER) AS lap_number
  FROM recs
)
SELECT session_key, driver_number, lap_number, TRY_CAST(rec->>'lap_duration' AS DOUBLE) AS lap_duration
FROM k WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""


def f1_race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: how many drivers, laps, position samples, stints and weather readings were landed."""
    payloads = _payloads(spark, tables_dir)
    parts = {
        "drivers": _latest(spark, tables_dir, "f1", "drivers", FD.F1_DRIVER, ["session_key", "driver_number"]),
        "laps": f1_laps(spark, tables_dir),
        "stints": f1_stints(spark, tables_dir),
        "positions": f1_session_record_table(payloads, "position"),
        "weather": f1_session_record_table(payloads, "weather"),
    }
    counts = None
    for name, df in parts.items():
        c = df.groupBy("session_key").agg(F.count(F.lit(1)).alias(name))
        counts = c if counts is None else counts.join(c, "session_key", "full_outer")
    return counts.select("session_key", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in parts])

NBA_GAMES_SQL = f"""
WITH {_landed_records_sql("nba", "games", "$.data")}
SELECT TRY_CAST(rec->>'id' AS BIGINT) AS game_id, rec->>'date' AS date, TRY_CAST(rec->>'season' AS INTEGER) AS season,
  rec->>'status' AS status, TRY_CAST(rec->>'period' AS INTEGER) AS period, rec->>'time' AS time,
  rec->'home_team'->>'full_name' AS home_team, TRY_CAST(rec->>'home_team_score' AS INTEGER) AS home_score,
  rec->'visitor_team'->>'full_name' AS visitor_team, TRY_CAST(rec->>'visitor_team_score' AS INTEGER) AS visitor_score,
  TRY_CAST(rec->>'postseason' AS BOOLEAN) AS postseason
FROM recs WHERE TRY_CAST(rec->>'id' AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TRY_CAST(rec->>'id' AS BIGINT) ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""

CRICKET_SERIES_SQL = f"""
WITH {_landed_records_sql("cricket", "series", "$.data").replace("WHERE json_valid(body)", "WHERE json_valid(body) AND body->>'status' = 'success'")}
SELECT rec->>'id' AS series_id, rec->>'name' AS name, rec->>'startDate' AS start_date, rec->>'endDate' AS end_date,
  CAST(coalesce(TRY_CAST(rec->>'odi' AS INTEGER), 0) AS INTEGER) AS odi,
  CAST(coalesce(TRY_CAST(rec->>'t20' AS INTEGER), 0) AS INTEGER) AS t20,
  CAST(coalesce(TRY_CAST(rec->>'test' AS INTEGER), 0) AS INTEGER) AS test,
  CAST(coalesce(TRY_CAST(rec->>'squads' AS INTEGER), 0) AS INTEGER) AS squads,
  CAST(coalesce(TRY_CAST(rec->>'matches' AS INTEGER), 0) AS INTEGER) AS matches
FROM recs WHERE rec->>'id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec->>'id' ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
"""
