"""Joins with one very frequent key."""

from pyspark.sql import functions as F

from ballotspark.operators import ballots


def test_ballots_of_a_hot_voter_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up ballots, half of them by one voter.
        votes = spark.range(0, 200_000, 1, 8).select(
            F.col("id").cast("string").alias("vote_id"),
            F.when(F.col("id") % 2 == 0, "hot").otherwise((F.col("id") % 5_000).cast("string")).alias("user_id"),
            F.lit(1).alias("candidate_id"), F.lit(1).alias("area_id"), F.lit(None).cast("timestamp_ntz").alias("vote_time"),
            F.lit(True).alias("is_valid"))
        users = votes.select("user_id", "area_id")
        joined = ballots.votes_with_voters(votes, users)
        assert len(joined.collect()) == 200_000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
