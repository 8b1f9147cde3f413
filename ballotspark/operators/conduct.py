"""Voters whose ballots cannot all be right: cast too far apart, or through several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions import epoch_micros
from ballotspark.operators.ballots import voter_roll
from ballotspark.operators.integrity import email_key
from ballotspark.operators.monitoring import haversine_km
from ballotspark.operators.succession import with_next

MAX_SPEED_KMH = 900.0


def impossible_travel(votes: DataFrame, users: DataFrame, areas: DataFrame, max_speed: float = MAX_SPEED_KMH, ranges: int | None = None) -> DataFrame:
    """Successive ballots of registered voters cast farther apart than ``max_speed`` km/h allows.

    A voter's distinct ballots are ordered by time, then vote_id, then area, and each is compared with the next.  Ballots
    cast at the same time count when their areas lie apart; their speed is NULL.  ``ranges`` sets how many parts the
    ballots are sorted into.
    """
    key = ["user_id", "vote_time", "vote_id", "area_id"]
    places = areas.select("area_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")).dropna()
    ballots = votes.select(*key).dropna().dropDuplicates().join(voter_roll(users).select("user_id"), "user_id", "left_semi").join(places, "area_id")
    pairs = with_next(ballots, "user_id", key[1:], ["vote_id", "area_id", "vote_time", "lat", "lon"], ranges).where(F.col("next").isNotNull())
    hours = (epoch_micros("next.vote_time") - epoch_micros("vote_time")) / 3.6e9
    return (
        pairs.withColumn("distance_km", haversine_km("lat", "lon", "next.lat", "next.lon"))
        .withColumn("speed_kmh", F.when(hours > 0, F.col("distance_km") / hours))
        .where((F.col("speed_kmh") > max_speed) | (F.col("speed_kmh").isNull() & (F.col("distance_km") > 0)))
        .select("user_id", F.col("vote_id").alias("first_vote_id"), F.col("area_id").alias("first_area_id"), F.col("vote_time").alias("first_time"),
                F.col("next.vote_id").alias("second_vote_id"), F.col("next.area_id").alias("second_area_id"),
                F.col("next.vote_time").alias("second_time"), "distance_km", "speed_kmh")
    )


IMPOSSIBLE_TRAVEL_SQL = """
WITH p AS (SELECT area_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM areas WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
b AS (
  SELECT DISTINCT v.user_id, v.vote_id, v.area_id, v.vote_time, p.lat, p.lon FROM votes v JOIN p ON v.area_id = p.area_id
  WHERE v.vote_id IS NOT NULL AND v.vote_time IS NOT NULL AND v.user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
),
n AS (
  SELECT *, lead(vote_id) OVER w AS vote2, lead(area_id) OVER w AS area2, lead(vote_time) OVER w AS time2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM b WINDOW w AS (PARTITION BY user_id ORDER BY vote_time, vote_id, area_id)
),
d AS (
  SELECT *, 2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(lat2) - radians(lat)) / 2), 2)
    + cos(radians(lat)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon)) / 2), 2)))) AS km,
    date_diff('microsecond', vote_time, time2) / 3.6e9 AS hours
  FROM n WHERE vote2 IS NOT NULL
)
SELECT user_id, vote_id, area_id, vote_time, vote2, area2, time2, km, CASE WHEN hours > 0 THEN km / hours END FROM d
WHERE CASE WHEN hours > 0 THEN km / hours > 900 ELSE km > 0 END
"""


def multi_account_voters(users: DataFrame, votes: DataFrame) -> DataFrame:
    """People who voted through two or more accounts with one email address.

    Addresses are compared without case and surrounding white space.  ``user_ids`` lists the accounts that voted;
    ``ballots`` counts their distinct vote_ids, ``valid_ballots`` those with at least one valid row.  Accounts are dealt
    and sorted by address once, and only those that share theirs meet the ballots.
    """
    by_id = Window.partitionBy("email_key").orderBy("user_id")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        users.select(email_key("email").alias("email_key"), "user_id")
        .where((F.col("email_key") != "") & F.col("user_id").isNotNull())
        .select("email_key", "user_id", F.lag("user_id").over(by_id).alias("previous"),
                F.first("user_id").over(whole).alias("first"), F.last("user_id").over(whole).alias("last"))
        .where((F.col("first") != F.col("last")) & ~F.col("user_id").eqNullSafe(F.col("previous")))
        .select("email_key", "user_id")
    )
    return (
        votes.where(F.col("vote_id").isNotNull()).join(shared, "user_id")
        .groupBy("email_key")
        .agg(F.array_sort(F.expr("collect_list(DISTINCT user_id)")).alias("user_ids"), F.count_distinct("vote_id").alias("ballots"),
             F.count_distinct(F.when(F.col("is_valid"), F.col("vote_id"))).alias("valid_ballots"))
        .where(F.size("user_ids") > 1)
    )


MULTI_ACCOUNT_VOTERS_SQL = r"""
WITH a AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, user_id FROM users WHERE user_id IS NOT NULL
),
f AS (
  SELECT a.email_key, a.user_id, v.vote_id, v.is_valid FROM a JOIN votes v ON a.user_id = v.user_id
  WHERE a.email_key <> '' AND v.vote_id IS NOT NULL
)
SELECT email_key, list_sort(list(DISTINCT user_id)), count(DISTINCT vote_id), count(DISTINCT vote_id) FILTER (is_valid)
FROM f GROUP BY email_key HAVING count(DISTINCT user_id) > 1
"""
