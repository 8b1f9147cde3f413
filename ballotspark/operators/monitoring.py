"""Dashboard tables: per-area summaries, turnout, hourly rates and sketches.

Every table here aggregates ballots first (partial plus final hash aggregate)
and joins the dimension afterwards, so joins touch one row per area or hour
rather than one per ballot.  Global windows (running totals over hours) run
over tables bounded by the election's time span, not by the ballot count.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.functions import epoch_micros, truncate_to_hour
from ballotspark.operators.ballots import voter_roll, voters



def _is(flag: bool) -> F.Column:
    return F.col("is_valid") == F.lit(flag)


def area_counts(votes: DataFrame) -> DataFrame:
    """Ballot counts by flag and distinct voters per non-NULL area_id.

    Ballots are read once: a first aggregate per (area, voter) carries the
    flag counts, a second per area adds them up and counts the voters.
    """
    per_voter = (
        votes.where(F.col("area_id").isNotNull())
        .groupBy("area_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count(F.when(_is(True), 1)).alias("valid_votes"),
            F.count(F.when(_is(False), 1)).alias("invalid_votes"),
            F.count(F.when(F.col("is_valid").isNull(), 1)).alias("unflagged_votes"),
        )
    )
    return per_voter.groupBy("area_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("votes", "valid_votes", "invalid_votes", "unflagged_votes")],
        F.count("user_id").alias("voters"),
    )


def summarize_areas(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach per-area counts to every areas row, zero counts for areas without ballots."""
    cols = ["votes", "valid_votes", "invalid_votes", "unflagged_votes", "voters"]
    joined = areas.select("area_id", "name", "latitude", "longitude").join(counts, "area_id", "left")
    return joined.select(
        "area_id", "name", "latitude", "longitude",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
    )


def area_summary(votes: DataFrame, areas: DataFrame) -> DataFrame:
    """Dashboard row per area: ballots by flag, distinct voters, name and coordinates."""
    return summarize_areas(area_counts(votes), areas)


AREA_SUMMARY_SQL = """
WITH c AS (
  SELECT area_id, count(*) AS votes,
         count(*) FILTER (WHERE is_valid) AS valid_votes,
         count(*) FILTER (WHERE NOT is_valid) AS invalid_votes,
         count(*) FILTER (WHERE is_valid IS NULL) AS unflagged_votes,
         count(DISTINCT user_id) AS voters
  FROM votes WHERE area_id IS NOT NULL GROUP BY area_id
)
SELECT a.area_id, a.name, a.latitude, a.longitude,
       coalesce(c.votes, 0) AS votes, coalesce(c.valid_votes, 0) AS valid_votes,
       coalesce(c.invalid_votes, 0) AS invalid_votes, coalesce(c.unflagged_votes, 0) AS unflagged_votes,
       coalesce(c.voters, 0) AS voters
FROM areas a LEFT JOIN c ON a.area_id = c.area_id
"""


def invalid_rate_by_area(votes: DataFrame) -> DataFrame:
    """Per non-NULL ballot area: valid, invalid and unflagged rows, and invalid / (valid + invalid)."""
    return (
        votes.where(F.col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(
            F.count(F.when(_is(True), 1)).alias("valid"),
            F.count(F.when(_is(False), 1)).alias("invalid"),
            F.count(F.when(F.col("is_valid").isNull(), 1)).alias("unflagged"),
        )
        .withColumn(
            "invalid_rate",
            F.when((F.col("valid") + F.col("invalid")) > 0, F.col("invalid") / (F.col("valid") + F.col("invalid"))),
        )
    )


INVALID_RATE_BY_AREA_SQL = """
SELECT area_id, count(*) FILTER (WHERE is_valid) AS valid, count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(*) FILTER (WHERE is_valid IS NULL) AS unflagged,
       CASE WHEN count(*) FILTER (WHERE is_valid IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE NOT is_valid) / count(*) FILTER (WHERE is_valid IS NOT NULL) END
         AS invalid_rate
FROM votes WHERE area_id IS NOT NULL GROUP BY area_id
"""


def _turnout(registered: DataFrame, votes: DataFrame, group_col: str) -> DataFrame:
    cast = votes.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_voted", F.lit(True))
    marked = registered.join(cast, "user_id", "left")
    return (
        marked.groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("registered"), F.count("_voted").alias("voted"))
        .withColumn("turnout", F.col("voted") / F.col("registered"))
    )


def turnout_by_area(users: DataFrame, votes: DataFrame, areas: DataFrame) -> DataFrame:
    """Per areas row: registered voters (home area), those with at least one ballot, and the share.

    A voter has voted when the exact user_id is on any ballot, whatever the
    flag.  Areas with no registered voter get 0 and a NULL turnout.
    """
    t = _turnout(voters(users), votes, "area_id")
    return (
        areas.select("area_id").join(t, "area_id", "left")
        .select("area_id", F.coalesce("registered", F.lit(0)).cast("long").alias("registered"),
                F.coalesce("voted", F.lit(0)).cast("long").alias("voted"), "turnout")
    )


TURNOUT_BY_AREA_SQL = """
WITH u AS (SELECT DISTINCT user_id, area_id FROM users),
v AS (SELECT DISTINCT user_id FROM votes WHERE user_id IS NOT NULL),
t AS (
  SELECT u.area_id, count(*) AS registered, count(v.user_id) AS voted
  FROM u LEFT JOIN v ON u.user_id = v.user_id GROUP BY u.area_id
)
SELECT a.area_id, coalesce(t.registered, 0) AS registered, coalesce(t.voted, 0) AS voted,
       t.voted / t.registered AS turnout
FROM areas a LEFT JOIN t ON a.area_id = t.area_id
"""


def turnout_by_registration_year(users: DataFrame, votes: DataFrame) -> DataFrame:
    """Turnout of voters grouped by registration year (NULL year kept as its own group)."""
    reg = (
        users.where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
        .select("user_id", F.year("created_at").alias("reg_year"))
    )
    return _turnout(reg, votes, "reg_year").select("reg_year", "registered", "voted", "turnout")


TURNOUT_BY_REGISTRATION_YEAR_SQL = """
WITH u AS (SELECT DISTINCT user_id, CAST(year(created_at) AS INTEGER) AS reg_year FROM users),
v AS (SELECT DISTINCT user_id FROM votes WHERE user_id IS NOT NULL)
SELECT reg_year, count(*) AS registered, count(v.user_id) AS voted, count(v.user_id) / count(*) AS turnout
FROM u LEFT JOIN v ON u.user_id = v.user_id GROUP BY reg_year
"""


def votes_per_hour(votes: DataFrame) -> DataFrame:
    """Hourly ballot counts per area (known area and time), split by flag."""
    return (
        votes.where(F.col("area_id").isNotNull() & F.col("vote_time").isNotNull())
        .groupBy("area_id", truncate_to_hour("vote_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("ballots"),
            F.count(F.when(_is(True), 1)).alias("valid"),
            F.count(F.when(_is(False), 1)).alias("invalid"),
            F.count(F.when(F.col("is_valid").isNull(), 1)).alias("unflagged"),
        )
    )


VOTES_PER_HOUR_SQL = """
SELECT area_id, date_trunc('hour', vote_time) AS hour_start, count(*) AS ballots,
       count(*) FILTER (WHERE is_valid) AS valid, count(*) FILTER (WHERE NOT is_valid) AS invalid,
       count(*) FILTER (WHERE is_valid IS NULL) AS unflagged
FROM votes WHERE area_id IS NOT NULL AND vote_time IS NOT NULL GROUP BY 1, 2
"""


def cumulative_turnout_curve(votes: DataFrame) -> DataFrame:
    """National ballots per hour, running total and running share of all timed ballots.

    The running window is global but runs over one row per hour of the
    election, a table whose size does not depend on the number of ballots.
    """
    hourly = (
        votes.where(F.col("vote_time").isNotNull())
        .groupBy(truncate_to_hour("vote_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("ballots"))
    )
    upto = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(0))
    return (
        hourly.withColumn("running_ballots", F.sum("ballots").over(upto).cast("long"))
        .withColumn("running_share", F.col("running_ballots") / F.sum("ballots").over(everything))
    )


CUMULATIVE_TURNOUT_CURVE_SQL = """
WITH h AS (SELECT date_trunc('hour', vote_time) AS hour_start, count(*) AS ballots
           FROM votes WHERE vote_time IS NOT NULL GROUP BY 1)
SELECT hour_start, ballots, CAST(sum(ballots) OVER (ORDER BY hour_start) AS BIGINT) AS running_ballots,
       sum(ballots) OVER (ORDER BY hour_start) / sum(ballots) OVER () AS running_share
FROM h
"""

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def vote_distance_km(votes: DataFrame, users: DataFrame, areas: DataFrame) -> DataFrame:
    """Great-circle distance between the ballot's area and the voter's home area.

    One row per ballot of a known voter whose two areas both have coordinates
    (haversine on a sphere of radius 6371.0088 km); 0 when the areas coincide.
    """
    home = voter_roll(users).withColumnRenamed("area_id", "user_area_id")
    coords = areas.select("area_id", F.col("latitude").cast("double").alias("lat"),
                          F.col("longitude").cast("double").alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cast_at = coords.select(F.col("area_id").alias("vote_area_id"), F.col("lat").alias("vlat"), F.col("lon").alias("vlon"))
    home_at = coords.select(F.col("area_id").alias("user_area_id"), F.col("lat").alias("hlat"), F.col("lon").alias("hlon"))
    return (
        votes.select("vote_id", "user_id", F.col("area_id").alias("vote_area_id"))
        .join(home, "user_id")
        .join(cast_at, "vote_area_id")
        .join(home_at, "user_area_id")
        .select("vote_id", "vote_area_id", "user_area_id",
                haversine_km("vlat", "vlon", "hlat", "hlon").alias("distance_km"))
    )


VOTE_DISTANCE_KM_SQL = """
WITH u AS (SELECT DISTINCT user_id, area_id FROM users),
c AS (SELECT area_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM areas
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT v.vote_id, v.area_id AS vote_area_id, u.area_id AS user_area_id,
       2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(h.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(h.lat)) * pow(sin((radians(h.lon) - radians(a.lon)) / 2), 2))))
         AS distance_km
FROM votes v JOIN u ON v.user_id = u.user_id JOIN c a ON v.area_id = a.area_id JOIN c h ON u.area_id = h.area_id
"""


def rate_anomalies(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Area-hours whose ballots exceed the area's mean hourly count plus ``threshold``
    population standard deviations, over the hours in which the area had ballots."""
    area = Window.partitionBy("area_id")
    return (
        hourly.withColumn("mean", F.avg("ballots").over(area))
        .withColumn("stddev", F.stddev_pop("ballots").over(area))
        .where(F.col("ballots") > F.col("mean") + F.lit(float(threshold)) * F.col("stddev"))
        .select("area_id", "hour_start", "ballots", "mean", "stddev")
    )


def vote_rate_anomalies(votes: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours in which an area received far more ballots than its usual hourly rate."""
    return rate_anomalies(votes_per_hour(votes).select("area_id", "hour_start", "ballots"), threshold)


VOTE_RATE_ANOMALIES_SQL = """
WITH h AS (SELECT area_id, date_trunc('hour', vote_time) AS hour_start, count(*) AS ballots
           FROM votes WHERE area_id IS NOT NULL AND vote_time IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(ballots) OVER (PARTITION BY area_id) AS mean,
             stddev_pop(ballots) OVER (PARTITION BY area_id) AS stddev FROM h)
SELECT area_id, hour_start, ballots, mean, stddev FROM s WHERE ballots > mean + 3 * stddev
"""


def usual_shares(votes: DataFrame, start: dt.datetime) -> DataFrame:
    """Each area's part of all ballots cast before ``start``."""
    earlier = votes.where(F.col("area_id").isNotNull() & (F.col("vote_time") < F.lit(start).cast("timestamp_ntz")))
    per_area = earlier.groupBy("area_id").agg(F.count(F.lit(1)).alias("ballots"))
    # One row per area.
    return per_area.select("area_id", (F.col("ballots") / F.sum("ballots").over(Window.partitionBy())).alias("usual_share"))


def rate_alerts(hourly: DataFrame, shares: DataFrame) -> DataFrame:
    """Area-hours with more ballots than the area's usual share of that hour's ballots, by over three times its square root.

    An area without a usual share expects no ballots.
    """
    national = hourly.groupBy("hour_start").agg(F.sum("ballots").alias("_national"))
    share = F.coalesce("usual_share", F.lit(0.0))
    return (
        hourly.join(national, "hour_start").join(shares, "area_id", "left")
        .select("area_id", "hour_start", "ballots", share.alias("usual_share"), (share * F.col("_national")).alias("expected"))
        .where(F.col("ballots") > F.col("expected") + 3 * F.sqrt("expected"))
    )


#: For ballots from 2026-11-03 on.
RATE_ALERTS_SQL = """
WITH b AS (SELECT area_id, vote_time, date_trunc('hour', vote_time) AS hour_start FROM votes
           WHERE area_id IS NOT NULL AND vote_time IS NOT NULL),
s AS (SELECT area_id, count(*) / sum(count(*)) OVER () AS share FROM b WHERE vote_time < TIMESTAMP '2026-11-03' GROUP BY 1),
h AS (SELECT area_id, hour_start, count(*) AS ballots FROM b WHERE vote_time >= TIMESTAMP '2026-11-03' GROUP BY 1, 2),
e AS (SELECT h.*, coalesce(share, 0) AS share, coalesce(share, 0) * sum(ballots) OVER (PARTITION BY hour_start) AS expected
      FROM h LEFT JOIN s ON h.area_id = s.area_id)
SELECT area_id, hour_start, ballots, share::DOUBLE, expected::DOUBLE FROM e WHERE ballots > expected + 3 * sqrt(expected)
"""


def approx_distinct_voters_by_area(votes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct voters per ballot area (relative sd 1% by default)."""
    return (
        votes.where(F.col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(F.approx_count_distinct("user_id", rsd=relative_sd).alias("voters_estimate"),
             F.count(F.lit(1)).alias("ballots"))
    )


def approx_vote_time_quantiles(votes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of vote time per area (rank error at most n / accuracy)."""
    micros = epoch_micros("vote_time")
    base = votes.where(F.col("area_id").isNotNull() & F.col("vote_time").isNotNull())
    q = base.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(micros, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def at(i):
        return F.timestamp_add("MICROSECOND", F.col("q")[i], epoch)

    return q.select("area_id", "n", at(0).alias("q1"), at(1).alias("median"), at(2).alias("q3"))


_MG_SCHEMA = T.StructType([T.StructField("candidate_id", T.LongType()), T.StructField("count", T.LongType())])


def _misra_gries(capacity: int):
    def summarize(batches):
        import pandas as pd

        summary: dict[int, int] = {}
        for pdf in batches:
            counts = pdf["candidate_id"].value_counts()
            for key, c in counts.items():
                summary[int(key)] = summary.get(int(key), 0) + int(c)
            if len(summary) > capacity:
                cut = sorted(summary.values(), reverse=True)[capacity]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        yield pd.DataFrame({"candidate_id": list(summary.keys()), "count": list(summary.values())},
                           columns=["candidate_id", "count"]).astype("int64")

    return summarize


def approx_top_candidates(votes: DataFrame, k: int = 10, epsilon: float = 0.0005) -> DataFrame:
    """Approximate top-k candidates by valid votes from mergeable Misra-Gries summaries.

    Each task keeps at most ceil(1/epsilon) counters however many ids it sees;
    summed summaries under-count any id by at most epsilon * N.
    """
    capacity = int(math.ceil(1.0 / epsilon))
    counted = votes.where((_is(True)) & F.col("candidate_id").isNotNull()).select("candidate_id")
    summaries = counted.mapInPandas(_misra_gries(capacity), _MG_SCHEMA)
    merged = summaries.groupBy("candidate_id").agg(F.sum("count").cast("long").alias("votes_estimate"))
    return merged.orderBy(F.col("votes_estimate").desc(), F.col("candidate_id")).limit(int(k))
