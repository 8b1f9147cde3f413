"""Stored summaries that can be merged: hourly ballots with voter sketches, and daily sketches of scores.

New ballots only add rows to a summary table; questions about any period are answered from that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions import truncate_to_hour

#: Log2 of the registers of a voter sketch: a standard error of about 1.6%, in at most 3 KB.
SKETCH_BITS = 12
#: Size of a score sketch: rank errors stay well within 0.1% of the rows.
SCORE_SKETCH_K = 16_384
COUNTS = ["votes", "valid_votes", "invalid_votes", "unflagged_votes"]


def hourly_summary(votes: DataFrame) -> DataFrame:
    """Per area and hour the ballots by flag, and a sketch of their voters.  Rows of several summaries add up."""
    flag = F.col("is_valid")
    return (
        votes.where(F.col("area_id").isNotNull() & F.col("vote_time").isNotNull())
        .groupBy("area_id", truncate_to_hour("vote_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("votes"), F.count_if(flag).alias("valid_votes"), F.count_if(~flag).alias("invalid_votes"),
             F.count_if(flag.isNull()).alias("unflagged_votes"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("voters"))
    )


def area_summary_by_period(hours: DataFrame, areas: DataFrame, periods: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """One row per period and area from stored hourly summaries.

    Periods begin and end at whole hours, the end excluded.  ``voters_estimate`` counts distinct voters approximately,
    each once however many hours they voted in.
    """
    time = lambda value: F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    spans = F.array(*[F.struct(time(a).alias("period_start"), time(b).alias("period_end")) for a, b in periods])
    during = F.filter(spans, lambda p: (F.col("hour_start") >= p["period_start"]) & (F.col("hour_start") < p["period_end"]))
    found = (
        hours.withColumn("p", F.explode(during)).groupBy("p", "area_id")
        .agg(*[F.sum(c).alias(c) for c in COUNTS], F.hll_sketch_estimate(F.hll_union_agg("voters")).alias("voters_estimate"))
    )
    return (
        areas.withColumn("p", F.explode(spans)).join(found, ["p", "area_id"], "left")
        .select("p.period_start", "p.period_end", "area_id", "name", "latitude", "longitude",
                *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in [*COUNTS, "voters_estimate"]])
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Per vote_day a sketch of raw_score; sketches of several days can be merged."""
    return scores.groupBy("vote_day").agg(F.kll_sketch_agg_double("raw_score", SCORE_SKETCH_K).alias("sketch"))


def offsets_by_day(summaries: DataFrame, share: float = 0.05) -> DataFrame:
    """For each day the score below which ``share`` of all rows up to that day lie, from the daily sketches alone."""
    # One row per day, so the window over all of them stays small.
    so_far = Window.orderBy("vote_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.kll_merge_agg_double("sketch", SCORE_SKETCH_K).over(so_far)
    return summaries.select("vote_day", merged.alias("merged")).select("vote_day", F.kll_sketch_get_quantile_double("merged", F.lit(share)).alias("offset"))
