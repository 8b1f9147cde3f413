"""Streaming jobs.  Each ``start_*`` function starts a query and returns it; each
``<name>(spark, source_dir)`` function runs the query over the files present
(``availableNow``) into a fresh folder under the shared folder and returns the
result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from ballotspark.functions import truncate_to_hour
from ballotspark.operators import ballots, changes, monitoring, tally
from ballotspark.operators.iforest import IsolationForestModel
from ballotspark.plans.outliers import features, fit_forest
from ballotspark.sources import schemas
from ballotspark.sources.tables import conform, cut_lineage, read_source, scratch_path
from ballotspark.streaming.sources import run_available, table_stream


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


# Running results ------------------------------------------------------------

def start_stream_results(votes_stream: DataFrame, candidates: DataFrame, results_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the ranked results current as ballots arrive.

    State is one count per candidate id (complete mode, no watermark), so a
    ballot arriving days late still counts.  Each micro-batch ranks the
    counts (ranking is not allowed inside a stream) and replaces the results
    snapshot; replaying a batch rewrites the same snapshot.
    """
    counts = tally.counts_by_candidate(votes_stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = tally.rank_totals(tally.with_candidate(batch, candidates))
        conform(ranked, schemas.RESULTS).write.mode("overwrite").parquet(results_path)

    return _writer(counts, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()


def stream_results(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_results", unique=True)
    q = start_stream_results(table_stream(spark, source_dir, "votes"), read_source(spark, source_dir, "candidates"),
                             f"{root}/results", f"{root}/checkpoint")
    run_available(q)
    return spark.read.schema(schemas.RESULTS).parquet(f"{root}/results")


# Invalid ballots ---------------------------------------------------------------

def start_stream_invalid_votes(votes_stream: DataFrame, sink_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append invalid ballots with the fixed reason to analyzed_anomalies (exactly-once file sink)."""
    report = conform(ballots.invalid_votes(votes_stream), schemas.ANALYZED_ANOMALIES)
    return _writer(report, checkpoint, available_now).outputMode("append").format("parquet").option(
        "path", sink_path).start()


def stream_invalid_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_invalid_votes", unique=True)
    run_available(start_stream_invalid_votes(table_stream(spark, source_dir, "votes"), f"{root}/sink",
                                             f"{root}/checkpoint"))
    return spark.read.schema(schemas.ANALYZED_ANOMALIES).parquet(f"{root}/sink")


# Outliers and invalid ballots with a saved model ------------------------------

STREAM_ANOMALY_COLUMNS = ["vote_id", "user_id", "vote_area_id", "user_area_id", "vote_time", "is_valid",
                          "anomaly_score", "outlier"]


def flag_stream(votes_stream: DataFrame, users: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Ballots of known voters that are invalid or that the model scores below zero."""
    feats = ballots.model_rows(votes_stream, users)
    scored = model.transform(feats).withColumnRenamed("anomaly", "outlier")
    return scored.where((F.col("is_valid") == F.lit(False)) | F.col("outlier")).select(*STREAM_ANOMALY_COLUMNS)


def start_stream_anomalies(votes_stream: DataFrame, users: DataFrame, model_path: str, sink_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score arriving ballots with the saved model (loaded, never refitted) and append flagged ones."""
    model = IsolationForestModel.load(model_path)
    flagged = flag_stream(votes_stream, users, model)
    return _writer(flagged, checkpoint, available_now).outputMode("append").format("parquet").option(
        "path", sink_path).start()


def stream_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_anomalies", unique=True)
    fit_forest(features(spark, source_dir)).save(f"{root}/model")
    users = read_source(spark, source_dir, "users")
    run_available(start_stream_anomalies(table_stream(spark, source_dir, "votes"), users, f"{root}/model",
                                         f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink").select(*STREAM_ANOMALY_COLUMNS)


# Change feed upserts ------------------------------------------------------------

def _committed(spark: SparkSession, root: str) -> int | None:
    """Highest committed micro-batch id, or None before the first commit."""
    try:
        row = spark.read.schema("batch_id long").parquet(f"{root}/commits").agg(F.max("batch_id")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row[0]


def _deltas(spark: SparkSession, root: str, last: int) -> DataFrame:
    """Recorded changes up to micro-batch ``last``; there may be none yet."""
    schema = T.StructType([*schemas.VOTE_CHANGES.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/deltas").where(F.col("batch_id") <= F.lit(last))


def latest_state(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest change per ballot over all committed micro-batches (highest lsn wins)."""
    last = _committed(spark, root)
    if last is None:
        return None
    deltas = _deltas(spark, root, last)
    cols = [f.name for f in schemas.VOTE_CHANGES.fields]
    return changes.latest_changes(deltas.select(*cols))


def start_stream_apply_changes(changes_stream: DataFrame, root: str, checkpoint: str,
                               snapshot: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of changes: record its latest change per ballot, and
    optionally rewrite the current votes table.

    Batch b writes only its own latest change per ballot to the
    ``deltas/batch_id=b`` partition (a replay replaces the partition), then
    appends b to ``commits``.  The state is the highest-lsn change per ballot
    across committed partitions, so a change arriving after a higher lsn of
    its ballot never overrides it, and a micro-batch costs work in proportion
    to its own rows.  When ``snapshot`` is given, the merged ballots are also
    written to ``current/batch=b``; on large tables leave it out and read
    :func:`current_votes`, which merges on read.
    """
    spark = changes_stream.sparkSession
    cols = [f.name for f in schemas.VOTE_CHANGES.fields]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = changes.latest_changes(batch.where(F.col("vote_id").isNotNull()).select(*cols))
        (latest.select(*cols).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/deltas"))
        if snapshot is not None:
            deltas = _deltas(spark, root, batch_id)
            state = changes.latest_changes(deltas.select(*cols))
            changes.merge_latest(snapshot, state).write.mode("overwrite").parquet(f"{root}/current/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/commits")

    return _writer(changes_stream, checkpoint, available_now).foreachBatch(upsert).start()


def current_votes(spark: SparkSession, snapshot: DataFrame, root: str) -> DataFrame:
    """The current votes table: the last materialised version, else the snapshot merged
    with the last committed state."""
    last = _committed(spark, root)
    if last is None:
        empty = spark.createDataFrame([], schemas.VOTE_CHANGES)
        return changes.merge_latest(snapshot, empty)
    try:
        return spark.read.schema(schemas.VOTES).parquet(f"{root}/current/batch={last}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return changes.merge_latest(snapshot, latest_state(spark, root))


def stream_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_apply_changes", unique=True)
    votes = read_source(spark, source_dir, "votes")
    run_available(start_stream_apply_changes(table_stream(spark, source_dir, "vote_changes"), f"{root}/state",
                                             f"{root}/checkpoint", snapshot=votes))
    return current_votes(spark, votes, f"{root}/state")


# De-duplication ------------------------------------------------------------------

def start_stream_dedupe_votes(votes_stream: DataFrame, sink_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Pass each ballot (vote_id) on once: replays and resubmissions of a seen id are dropped.

    The state holds one key per ballot id for the life of the query (no
    watermark, so a replay arriving days later is still caught); on a large
    deployment use the RocksDB state store provider.
    """
    once = votes_stream.where(F.col("vote_id").isNotNull()).dropDuplicates(["vote_id"])
    return _writer(once, checkpoint, available_now).outputMode("append").format("parquet").option(
        "path", sink_path).start()


def stream_dedupe_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_dedupe_votes", unique=True)
    run_available(start_stream_dedupe_votes(table_stream(spark, source_dir, "votes"), f"{root}/sink",
                                            f"{root}/checkpoint"))
    return spark.read.schema(schemas.VOTES).parquet(f"{root}/sink")


# Repeat voters --------------------------------------------------------------------

def start_stream_repeat_voters(votes_stream: DataFrame, sink_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append every ballot of a voter from the micro-batch on that brings the voter's second vote_id.

    Batch b keeps its ballots, exact repeats dropped, in ``ballots/batch=b`` under the checkpoint folder and appends the
    held ones to ``batch=b`` of the sink; a repeated batch replaces both.  A second ballot may come at any time, so
    earlier ballots are kept for the life of the query: on disk, and looked up for the batch's own voters by one join.
    """
    spark = votes_stream.sparkSession
    cast = votes_stream.where(F.col("user_id").isNotNull() & F.col("vote_id").isNotNull()).select(*schemas.VOTE_COLUMNS)
    kept = T.StructType([*schemas.VOTES.fields, T.StructField("batch", T.LongType())])

    def reveal(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if batch_id > 0:
            earlier = spark.read.schema(kept).parquet(f"{checkpoint}/ballots").where(F.col("batch") < batch_id).drop("batch")
            batch = batch.subtract(earlier)
        batch.distinct().write.mode("overwrite").parquet(f"{checkpoint}/ballots/batch={batch_id}")
        fresh = spark.read.schema(schemas.VOTES).parquet(f"{checkpoint}/ballots/batch={batch_id}")
        known = fresh.withColumn("fresh", F.lit(True))
        if earlier is not None:
            known = known.unionByName(earlier.join(fresh.select("user_id").distinct(), "user_id", "left_semi").withColumn("fresh", F.lit(False)))
        before = F.when(~F.col("fresh"), F.col("vote_id"))
        voters = known.groupBy("user_id").agg(F.min("vote_id").alias("least"), F.max("vote_id").alias("most"), F.coalesce(F.min(before) < F.max(before), F.lit(False)).alias("revealed"))
        repeat = voters.where("least < most").select("user_id", "revealed")
        held = known.join(repeat, "user_id").where("fresh or not revealed").select(*schemas.VOTE_COLUMNS)
        held.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")

    return _writer(cast, checkpoint, available_now).foreachBatch(reveal).start()


def stream_repeat_voters(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_repeat_voters", unique=True)
    run_available(start_stream_repeat_voters(table_stream(spark, source_dir, "votes"), f"{root}/held", f"{root}/checkpoint"))
    return spark.read.schema(schemas.VOTES).parquet(f"{root}/held").select(*schemas.VOTE_COLUMNS)


# Area dashboard --------------------------------------------------------------------

_COUNT_COLUMNS = ["votes", "valid_votes", "invalid_votes", "unflagged_votes", "voters"]


def _sightings(votes: DataFrame) -> DataFrame:
    """Rows to sum per area: one for every ballot, and one for each voter's first ballot in an area."""
    cast = votes.where(F.col("area_id").isNotNull())
    flag, no, yes = F.col("is_valid"), F.lit(0), F.lit(1)
    counts = [yes, F.when(flag, yes).otherwise(no), F.when(~flag, yes).otherwise(no),
              F.when(flag.isNull(), yes).otherwise(no), no]
    ballots_cast = cast.select("area_id", *[c.alias(n) for c, n in zip(counts, _COUNT_COLUMNS)])
    pairs = cast.where(F.col("user_id").isNotNull()).select("area_id", "user_id").dropDuplicates()
    return ballots_cast.unionByName(
        pairs.select("area_id", *[F.lit(int(n == "voters")).alias(n) for n in _COUNT_COLUMNS]))


def _area_totals(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Per-area totals after the last committed batch before ``batch_id``."""
    last = _committed(spark, root)
    if last is not None and last >= batch_id:
        last = batch_id - 1 if batch_id > 0 else None
    if last is None:
        return None
    return spark.read.parquet(f"{root}/totals/batch={last}")


def start_stream_area_summary(votes_stream: DataFrame, areas: DataFrame, root: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Replace the per-area dashboard summary after each micro-batch.

    Spark's streaming de-duplication passes each (area, voter) pair on once (its
    state store keeps one key per pair and restores it on restart); ballots
    themselves need no state.  Each batch adds its deltas
    to the per-area totals of the last committed batch, writes them to
    ``totals/batch=b``, commits b, and overwrites ``summary``.  A replayed batch
    recomputes the same totals from the same predecessor, and per-batch work
    is proportional to the batch, not to the history.
    """
    spark = votes_stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        step = batch.groupBy("area_id").agg(*[F.sum(c).alias(c) for c in _COUNT_COLUMNS])
        previous = _area_totals(spark, root, batch_id)
        totals = step if previous is None else previous.unionByName(step)
        totals = totals.groupBy("area_id").agg(*[F.sum(c).cast("long").alias(c) for c in _COUNT_COLUMNS])
        totals.write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/commits")
        current = spark.read.parquet(f"{root}/totals/batch={batch_id}")
        monitoring.summarize_areas(current, areas).write.mode("overwrite").parquet(f"{root}/summary")

    return _writer(_sightings(votes_stream), checkpoint, available_now).outputMode("append").foreachBatch(publish).start()


def stream_area_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_area_summary", unique=True)
    areas = read_source(spark, source_dir, "areas")
    run_available(start_stream_area_summary(table_stream(spark, source_dir, "votes"), areas, f"{root}/state",
                                             f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/state/summary")


# Hourly rates -----------------------------------------------------------------------

def start_stream_vote_rates(votes_stream: DataFrame, flags_path: str, checkpoint: str, threshold: float = 3.0,
                            available_now: bool = True) -> StreamingQuery:
    """Hourly ballots per area as a complete-mode aggregate (no watermark: late ballots
    always count; state is one row per area and hour), with the abnormal hours
    recomputed and the flags table replaced after every micro-batch."""
    hourly = (
        votes_stream.where(F.col("area_id").isNotNull() & F.col("vote_time").isNotNull())
        .groupBy("area_id", truncate_to_hour("vote_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("ballots"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        monitoring.rate_anomalies(batch, threshold).write.mode("overwrite").parquet(flags_path)

    return _writer(hourly, checkpoint, available_now).outputMode("complete").foreachBatch(publish).start()


def stream_vote_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_vote_rates", unique=True)
    run_available(start_stream_vote_rates(table_stream(spark, source_dir, "votes"), f"{root}/flags",
                                          f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/flags")


# Rate alerts against a stored baseline ------------------------------------------------

ELECTION_DAY = dt.datetime(2026, 11, 3)
OPEN_FOR = dt.timedelta(days=3)
_HOURS = "area_id long, hour_start timestamp_ntz, ballots long"


def start_stream_rate_alerts(votes_stream: DataFrame, shares: DataFrame, root: str, checkpoint: str, start: dt.datetime = ELECTION_DAY,
                             available_now: bool = True) -> StreamingQuery:
    """Alert when an area's hourly ballots exceed its usual share of them.

    Each micro-batch appends the alerts for the hours it touches to ``alerts``.  Counts of an hour stay open until three
    days after it, by the newest vote_time seen; then they move to ``closed`` and later ballots go to ``late``.
    A watermark of Spark's own would drop those instead of keeping them, so the open hours are a
    small table per batch.  A repeated batch starts from the same predecessor and replaces its own tables.
    """
    spark = votes_stream.sparkSession
    cast = votes_stream.where(F.col("area_id").isNotNull() & (F.col("vote_time") >= F.lit(start).cast("timestamp_ntz")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        earlier = _area_totals(spark, root, batch_id)
        newest = batch.select(F.max("vote_time").alias("newest"))
        if earlier is not None:
            newest = newest.union(earlier.select(F.max("newest")))
        newest = newest.agg(F.max("newest")).first()[0]
        if newest is not None:
            limit = F.lit(newest - OPEN_FOR).cast("timestamp_ntz")
            batch.where(F.col("vote_time") < limit).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
            fresh = batch.where(F.col("vote_time") >= limit).groupBy("area_id", truncate_to_hour("vote_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("ballots"))
            hours = fresh if earlier is None else fresh.unionByName(earlier.drop("newest"))
            hours = cut_lineage(hours.groupBy("area_id", "hour_start").agg(F.sum("ballots").alias("ballots")))
            touched = fresh.select("hour_start").distinct()
            monitoring.rate_alerts(hours, shares).join(touched, "hour_start", "left_semi").write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
            past = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= limit
            hours.where(past).write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
            still_open = hours.where(~past).withColumn("newest", F.lit(newest).cast("timestamp_ntz"))
            still_open.write.mode("overwrite").parquet(f"{root}/totals/batch={batch_id}")
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/commits")
        batch.unpersist()

    return _writer(cast, checkpoint, available_now).foreachBatch(publish).start()


def rate_alerts_so_far(spark: SparkSession, root: str, shares: DataFrame) -> DataFrame:
    """Alerts over all ballots that the stream has read, late ones included."""
    last = _committed(spark, root)
    if last is None:
        return monitoring.rate_alerts(spark.createDataFrame([], _HOURS), shares)
    done = F.col("batch") <= last
    closed = spark.read.schema(f"{_HOURS}, batch long").parquet(f"{root}/closed").where(done).drop("batch")
    late = spark.read.schema(T.StructType([*schemas.VOTES.fields, T.StructField("batch", T.LongType())])).parquet(f"{root}/late").where(done)
    hours = closed.union(spark.read.schema(_HOURS).parquet(f"{root}/totals/batch={last}")).union(
        late.select("area_id", truncate_to_hour("vote_time"), F.lit(1).cast("long")))
    return monitoring.rate_alerts(hours.groupBy("area_id", "hour_start").agg(F.sum("ballots").alias("ballots")), shares)


def stream_rate_alerts(spark: SparkSession, source_dir: str, start: dt.datetime = ELECTION_DAY) -> DataFrame:
    """Store the usual shares, then read the ballots from ``start`` on as a stream."""
    root = scratch_path(spark, "stream_rate_alerts", unique=True)
    monitoring.usual_shares(read_source(spark, source_dir, "votes"), start).write.parquet(f"{root}/usual_shares")
    shares = spark.read.schema("area_id long, usual_share double").parquet(f"{root}/usual_shares")
    run_available(start_stream_rate_alerts(table_stream(spark, source_dir, "votes"), shares, f"{root}/state", f"{root}/checkpoint", start))
    return rate_alerts_so_far(spark, f"{root}/state", shares)
