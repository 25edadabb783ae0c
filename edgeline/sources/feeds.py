"""Landed live-feed payloads turned into typed tables.

A payload row holds one API response: ``(payload_id, provider, endpoint,
params, fetched_at, http_status, body)``.  The same payload can land more
than once, bodies can be error messages or truncated JSON, and entities are
re-delivered by later payloads.  Every feed table is built the same way:

1. keep one row per ``payload_id`` with status 200 (a hash aggregation),
2. parse the body with an explicit schema (``from_json``; invalid or
   wrongly shaped JSON parses to null and contributes nothing),
3. explode the records with their position, and
4. keep, per entity key, the record from the latest ``fetched_at``
   (ties to the larger ``payload_id``, then the later position) with one
   ``max_by`` aggregation, so no sort or single-task window is needed.

Text fields that may arrive as numbers, objects or junk are read as strings
(Spark keeps the raw JSON text) and converted with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRAY = "array"  # body is a JSON array of records
DATA = "data"  # body is an object whose ``data`` field holds the records
SUCCESS = "success"  # cricket envelope: ``{status: 'success', data: ...}``


def landed(payloads: DataFrame, provider: str, endpoint: str) -> DataFrame:
    """Successful payloads of one endpoint, each ``payload_id`` once."""
    rows = payloads.where(
        (F.col("provider") == provider) & (F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
    )
    return rows.groupBy("payload_id").agg(
        F.first("fetched_at").alias("fetched_at"), F.first("body").alias("body"), F.first("params").alias("params")
    )


def raw_items(base: DataFrame, shape: str = ARRAY) -> DataFrame:
    """``(payload_id, fetched_at, pos, raw)``: each record of a well-formed payload as JSON text.

    Bodies are parsed as arrays of strings, which keeps every element's raw
    JSON; a malformed element then affects only itself.  A payload that is
    not valid JSON, or whose top level does not fit ``shape``, yields nothing.
    """
    body = F.ltrim(F.col("body"))
    if shape == ARRAY:
        items = F.when(body.startswith("["), F.from_json("body", "array<string>"))
    else:
        env = F.when(body.startswith("{"), F.from_json("body", "struct<status:string,data:string>"))
        base = base.withColumn("_env", env)
        if shape == SUCCESS:
            base = base.where(F.col("_env.status") == "success")
        data = F.col("_env.data")
        items = F.when(F.ltrim(data).startswith("["), F.from_json(data, "array<string>"))
    return base.select("payload_id", "fetched_at", F.posexplode(items).alias("pos", "raw"))


def records(payloads: DataFrame, provider: str, endpoint: str, record: T.StructType, shape: str = ARRAY,
            raw: bool = False) -> DataFrame:
    """``(payload_id, fetched_at, pos, rec)`` for every object record of every valid payload.

    With ``raw``, ``rec`` also holds the record's JSON text under that name.
    """
    items = raw_items(landed(payloads, provider, endpoint), shape)
    parsed = F.from_json("raw", record)
    rec = F.when(F.ltrim(F.col("raw")).startswith("{"), parsed.withField("raw", F.col("raw")) if raw else parsed)
    return items.select("payload_id", "fetched_at", "pos", rec.alias("rec")).where(F.col("rec").isNotNull())


def latest(recs: DataFrame, key: Sequence[Column | str], names: Sequence[str]) -> DataFrame:
    """Per entity key, the record delivered last; returns ``names`` plus ``rec`` and ``payload_id``."""
    keyed = recs.select(*[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(key, names)], "*")
    best = F.max_by(F.struct("rec", "payload_id"), F.struct("fetched_at", "payload_id", "pos"))
    out = keyed
    for n in names:
        out = out.where(F.col(n).isNotNull())
    return out.groupBy(*names).agg(best.alias("_b")).select(*names, "_b.rec", "_b.payload_id")


def match_info(payloads: DataFrame) -> DataFrame:
    """The cricket match of each usable match-info payload: its delivery, ``match_id``, names and scorecard.

    Works on streams too, so repeated payloads stay. A scorecard entry that is no object has neither batsman nor runs.
    """
    envelope = F.when(F.ltrim("body").startswith("{"), F.from_json("body", "struct<status:string,data:string>"))
    wanted = (F.col("provider") == "cricket") & (F.col("endpoint") == "match_info") & (F.col("http_status") == 200)
    found = payloads.where(wanted).select("payload_id", "fetched_at", envelope.alias("env"))
    found = found.where((F.col("env.status") == "success") & F.ltrim("env.data").startswith("{"))
    match = F.from_json("env.data", "struct<id:string,name:string,tossWinner:string,scorecard:string>")
    found = found.select("payload_id", "fetched_at", match.alias("match")).where(F.col("match.id").isNotNull())
    entries = F.when(F.ltrim("match.scorecard").startswith("["), F.from_json("match.scorecard", "array<string>"))
    card = F.transform(entries, lambda e: F.struct(
        F.get_json_object(e, "$.batsman").alias("batsman"), F.get_json_object(e, "$.r").try_cast("int").alias("runs")))
    return found.select("payload_id", "fetched_at", F.col("match.id").alias("match_id"), "match.name",
                        F.col("match.tossWinner").alias("toss_winner"), card.alias("scorecard"))


def iso_to_utc(text: Column) -> Column:
    """An ISO-8601 time with an optional offset or ``Z`` as zone-less UTC wall-clock time."""
    local = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)", 1)
    wall = F.regexp_replace(local, "T", " ").try_cast("timestamp_ntz")
    sign = F.regexp_extract(text, r"([+-])(\d{2}):?(\d{2})$", 1)
    hh = F.regexp_extract(text, r"([+-])(\d{2}):?(\d{2})$", 2)
    mm = F.regexp_extract(text, r"([+-])(\d{2}):?(\d{2})$", 3)
    minutes = F.when(sign == "", F.lit(0)).otherwise(
        (hh.cast("int") * 60 + mm.cast("int")) * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    )
    shifted = wall - F.make_interval(mins=minutes)
    return F.when(local == "", F.lit(None).cast("timestamp_ntz")).otherwise(shifted)


def s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def i(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType())


def b(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def d(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType())


def flag_field(name: str) -> T.StructField:
    return T.StructField(name, T.BooleanType())


def struct(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


# Record schemas of the landed feeds, one per endpoint.
F1_DRIVER = struct(b("session_key"), i("driver_number"), s("broadcast_name"), s("full_name"), s("name_acronym"),
                   s("team_name"), s("team_colour"), s("country_code"))
F1_MEETING = struct(b("meeting_key"), s("meeting_name"), s("meeting_official_name"), s("location"),
                    s("country_name"), s("date_start"), i("year"))
F1_SESSION = struct(b("session_key"), b("meeting_key"), s("session_name"), s("session_type"), s("date_start"), i("year"))
F1_LAP = struct(b("session_key"), i("driver_number"), i("lap_number"), s("lap_duration"))
F1_STINT = struct(b("session_key"), i("driver_number"), i("stint_number"), s("compound"), i("lap_start"), i("lap_end"))
F1_POSITION = struct(b("session_key"), i("driver_number"), s("date"), i("position"))
F1_PIT = struct(b("session_key"), i("driver_number"), s("date"), i("lap_number"), s("pit_duration"))
F1_INTERVAL = struct(b("session_key"), i("driver_number"), s("date"), s("gap_to_leader"), s("interval"))
F1_WEATHER = struct(b("session_key"), s("date"), d("air_temperature"), d("track_temperature"), d("humidity"))
F1_RACE_CONTROL = struct(b("session_key"), s("date"), s("category"), s("flag"), s("message"), i("driver_number"))

# Records that sessions deliver again and again. Numbers delivered as text are null.
SESSION_RECORDS = {
    "position": F1_POSITION,
    "pit": struct(b("session_key"), i("driver_number"), s("date"), i("lap_number"), d("pit_duration")),
    "intervals": struct(b("session_key"), i("driver_number"), s("date"), d("gap_to_leader"), d("interval")),
    "weather": struct(b("session_key"), s("date"), d("air_temperature"), d("track_temperature"), d("humidity"), d("pressure"),
                      d("rainfall"), d("wind_speed"), d("wind_direction")),
    "race_control": F1_RACE_CONTROL,
}

CRICKET_MATCH = struct(s("id"), s("name"), s("status"), s("venue"), s("date"), s("dateTimeGMT"), s("matchType"),
                       T.StructField("teams", T.ArrayType(T.StringType())),
                       T.StructField("score", T.ArrayType(T.StringType())),
                       s("series_id"), flag_field("matchStarted"), flag_field("matchEnded"))
CRICKET_SERIES = struct(s("id"), s("name"), s("startDate"), s("endDate"), i("odi"), i("t20"), i("test"),
                        i("squads"), i("matches"))
CRICKET_PLAYER = struct(s("id"), s("name"), s("country"))
CRICKET_INNINGS = struct(s("r"), s("w"), s("o"))

NBA_TEAM = struct(b("id"), s("full_name"), s("abbreviation"), s("conference"), s("division"))
NBA_PLAYER = struct(b("id"), s("first_name"), s("last_name"), s("position"), s("height"), s("weight"),
                    s("jersey_number"), s("college"), s("country"), i("draft_year"), i("draft_round"),
                    i("draft_number"),
                    T.StructField("team", struct(s("full_name"), s("abbreviation"), s("conference"), s("division"))))
NBA_GAME = struct(b("id"), s("date"), i("season"), s("status"), i("period"), s("time"),
                  T.StructField("home_team", struct(b("id"), s("full_name"))), i("home_team_score"),
                  T.StructField("visitor_team", struct(b("id"), s("full_name"))), i("visitor_team_score"),
                  flag_field("postseason"))
BOX_INTS = ["pts", "ast", "reb", "stl", "blk", "turnover", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb",
            "dreb", "pf"]
BOX_PCTS = ["fg_pct", "fg3_pct", "ft_pct"]
NBA_STAT = struct(b("id"), T.StructField("player", struct(b("id"), s("first_name"), s("last_name"))),
                  T.StructField("team", struct(s("full_name"))), s("game"), s("min"),
                  *[i(c) for c in BOX_INTS], *[d(c) for c in BOX_PCTS])

ODDS_OUTCOME = struct(s("name"), d("price"), d("point"))
ODDS_MARKET = struct(s("key"), T.StructField("outcomes", T.ArrayType(ODDS_OUTCOME)))
ODDS_BOOKMAKER = struct(s("title"), T.StructField("markets", T.ArrayType(ODDS_MARKET)))
ODDS_EVENT = struct(s("id"), s("sport_key"), s("home_team"), s("away_team"), s("commence_time"),
                    T.StructField("bookmakers", T.ArrayType(ODDS_BOOKMAKER)))
ODDS_SCORE = struct(s("id"), s("sport_key"), s("home_team"), s("away_team"), s("commence_time"),
                    flag_field("completed"), T.StructField("scores", T.ArrayType(struct(s("name"), s("score")))))
ODDS_SPORT = struct(s("key"), s("title"), flag_field("active"))


def innings_text(entry: Column) -> Column:
    """One innings as ``{r}/{w} ({o} ov)``; '' without runs; a non-object entry as its text; '' if absent."""
    parsed = F.from_json(entry, CRICKET_INNINGS)
    is_obj = F.ltrim(entry).startswith("{")
    r = parsed["r"]
    runs_missing = r.isNull() | (r.try_cast("double") == 0)
    text = F.concat(
        F.coalesce(r, F.lit("")), F.lit("/"), F.coalesce(parsed["w"], F.lit("")), F.lit(" ("),
        F.coalesce(parsed["o"], F.lit("")), F.lit(" ov)"),
    )
    return (
        F.when(entry.isNull(), F.lit(""))
        .when(is_obj, F.when(runs_missing, F.lit("")).otherwise(text))
        .otherwise(entry)
    )
