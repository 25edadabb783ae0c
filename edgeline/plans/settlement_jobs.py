"""Settlement jobs: what contests, users and bettors paid and won, from entries and bet slips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.functions.columns import safe_div
from edgeline.sources.tables import fresh_path, table


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contest entries without repeated rows."""
    return table(spark, tables_dir, "user_entries").drop("lineup", "rank").distinct()


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def contest_settlement(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Fees, payouts, margin, fill rate and winner of every contest.

    Entries of unknown contests count nowhere; they are written to ``quarantine_path``.
    """
    contests, entries = table(spark, tables_dir, "contests"), _entries(spark, tables_dir)
    entries.join(contests, "contest_id", "left_anti").write.parquet(quarantine_path or fresh_path(spark, "rejects", "contest_entries"))
    first = F.struct(-F.col("total_score"), "entry_time", "entry_id")
    scored = F.col("total_score").isNotNull()
    sums = entries.groupBy("contest_id").agg(
        F.count("*").alias("entries"), F.count("payout").alias("settled"), _total("payout").alias("paid"),
        F.min_by(F.when(scored, F.struct("user_id", "total_score")), F.when(scored, first)).alias("best"))
    count = F.coalesce("entries", F.lit(0))
    fees, paid = F.col("entry_fee") * count, F.coalesce("paid", F.lit(0.0))
    return contests.join(sums, "contest_id", "left").select(
        "contest_id", F.lower(F.trim("status")).alias("status"), count.alias("entries"), F.coalesce("settled", F.lit(0)).alias("settled"),
        fees.alias("fees"), paid.alias("paid"), (fees - paid).alias("margin"), safe_div(count, "max_entries").alias("fill_rate"),
        F.col("best.user_id").alias("winner_user_id"), F.col("best.total_score").alias("top_score"))


CONTEST_SETTLEMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_entries),
s AS (
  SELECT contest_id, count(*) AS entries, count(payout) AS settled, coalesce(sum(payout), 0) AS paid, max(total_score) AS top_score
  FROM e GROUP BY 1
),
w AS (
  SELECT contest_id, user_id FROM e WHERE total_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY total_score DESC, entry_time, entry_id) = 1
)
SELECT c.contest_id, lower(trim(status)) AS status, coalesce(entries, 0) AS entries, coalesce(settled, 0) AS settled,
  entry_fee * coalesce(entries, 0) AS fees, coalesce(paid, 0) AS paid, entry_fee * coalesce(entries, 0) - coalesce(paid, 0) AS margin,
  coalesce(entries, 0) / nullif(max_entries, 0) AS fill_rate, w.user_id AS winner_user_id, top_score
FROM contests c LEFT JOIN s USING (contest_id) LEFT JOIN w USING (contest_id)
"""


def user_profile_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's activity totals, the inputs of the risk and anomaly models, from their contest entries."""
    fees = table(spark, tables_dir, "contests").select("contest_id", "entry_fee")
    users = table(spark, tables_dir, "user_profiles").select("user_id", F.lit(True).alias("has_profile")).distinct()
    won = F.when(F.col("payout").isNotNull(), (F.col("payout") > 0).cast("double"))
    totals = _entries(spark, tables_dir).join(fees, "contest_id", "left").groupBy("user_id").agg(
        F.count("*").alias("total_entries"), F.count_distinct("contest_id").alias("total_contests"), _total("entry_fee").alias("total_wagered"),
        F.avg("entry_fee").alias("avg_entry_fee"), _total("payout").alias("total_won"), F.avg(won).alias("win_rate"), F.max("entry_time").alias("last_active"))
    return totals.join(users, "user_id", "left").select(
        "user_id", "total_entries", "total_contests", "total_wagered", "avg_entry_fee", "total_won",
        (F.col("total_won") - F.col("total_wagered")).alias("net_profit"), "win_rate", "last_active", F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


USER_PROFILE_REBUILD_SQL = """
WITH t AS (
  SELECT user_id, count(*) AS total_entries, count(DISTINCT e.contest_id) AS total_contests, coalesce(sum(entry_fee), 0) AS total_wagered,
    avg(entry_fee) AS avg_entry_fee, coalesce(sum(payout), 0) AS total_won, avg(CASE WHEN payout IS NOT NULL THEN (payout > 0)::INT END) AS win_rate,
    max(entry_time) AS last_active
  FROM (SELECT DISTINCT * FROM user_entries) e LEFT JOIN contests c USING (contest_id) GROUP BY 1
)
SELECT user_id, total_entries, total_contests, total_wagered, avg_entry_fee, total_won, total_won - total_wagered AS net_profit, win_rate,
  last_active, user_id IN (SELECT user_id FROM user_profiles) AS has_profile
FROM t
"""


def _payout(odds: Column) -> Column:
    """Profit on a stake of 1 at American odds; null for odds of 0."""
    return F.when(odds > 0, odds / 100).when(odds < 0, F.lit(100) / -odds)


def bettor_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets, profit, return and win rate of every bettor, and how often their odds paid more than the closing odds."""
    markets = table(spark, tables_dir, "market_odds").select("market_id", "result", "closing_odds")
    slips = table(spark, tables_dir, "bet_slips").where("odds <> 0").join(markets, "market_id", "left")
    settled, won = F.col("result").isNotNull(), F.col("result") == 1
    profit = F.when(won, F.col("stake") * _payout(F.col("odds"))).when(settled, -F.col("stake"))
    above = (_payout(F.col("odds")) > _payout(F.col("closing_odds"))).cast("double")
    sums = slips.groupBy("user_id").agg(
        F.count("*").alias("bets"), F.count_if(~settled).alias("open_bets"), _total(F.when(settled, F.col("stake"))).alias("staked"),
        _total(profit).alias("profit"), F.avg(won.cast("double")).alias("win_rate"), F.avg(above).alias("above_close_share"))
    return sums.select("user_id", "bets", "open_bets", "staked", "profit", safe_div("profit", "staked").alias("roi"), "win_rate", "above_close_share")


BETTOR_LEDGER_SQL = """
WITH s AS (
  SELECT b.*, result, closing_odds, CASE WHEN odds > 0 THEN odds / 100.0 ELSE -100.0 / odds END AS pays,
    CASE WHEN closing_odds > 0 THEN closing_odds / 100.0 WHEN closing_odds < 0 THEN -100.0 / closing_odds END AS close_pays
  FROM bet_slips b LEFT JOIN market_odds USING (market_id) WHERE odds <> 0
),
t AS (
  SELECT user_id, count(*) AS bets, count(*) FILTER (WHERE result IS NULL) AS open_bets,
    coalesce(sum(stake) FILTER (WHERE result IS NOT NULL), 0) AS staked,
    coalesce(sum(CASE WHEN result = 1 THEN stake * pays WHEN result IS NOT NULL THEN -stake END), 0) AS profit,
    avg((result = 1)::INT) AS win_rate, avg((pays > close_pays)::INT) AS above_close_share
  FROM s GROUP BY 1
)
SELECT user_id, bets, open_bets, staked, profit, profit / nullif(staked, 0) AS roi, win_rate, above_close_share FROM t
"""
