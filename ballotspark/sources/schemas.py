"""Declared schemas of the source tables and of the job sinks.

Sources are read with these schemas instead of inferring them, so a file with
a drifted type fails loudly at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
])

CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("area_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

VOTES = T.StructType([
    T.StructField("vote_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("vote_time", T.TimestampNTZType()),
    T.StructField("is_valid", T.BooleanType()),
])

VOTE_CHANGES = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    *VOTES.fields,
])

# Sink of the ranked tally.
RESULTS = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("total_votes", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("candidate_rank", T.LongType()),
])

# Sink of the invalid-ballot report.
ANALYZED_ANOMALIES = T.StructType([*VOTES.fields, T.StructField("reason", T.StringType())])

# Sink of the outlier job.
DETECTED_ANOMALIES = T.StructType([
    T.StructField("vote_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("vote_area_id", T.LongType()),
    T.StructField("user_area_id", T.LongType()),
    T.StructField("vote_time", T.LongType()),
    T.StructField("anomaly", T.BooleanType()),
    T.StructField("anomaly_score", T.DoubleType()),
])

SOURCES = {
    "areas": AREAS,
    "candidates": CANDIDATES,
    "users": USERS,
    "votes": VOTES,
    "vote_changes": VOTE_CHANGES,
}

# Primary key (first column) of each source table.
PRIMARY_KEYS = {
    "areas": "area_id",
    "candidates": "candidate_id",
    "users": "user_id",
    "votes": "vote_id",
}

# Declared length limits, in Unicode code points.
LENGTH_LIMITS = {
    ("areas", "name"): 100,
    ("candidates", "name"): 100,
    ("users", "first_name"): 100,
    ("users", "last_name"): 100,
    ("users", "email"): 255,
}

# Columns that hold UUID-shaped keys.
UUID_COLUMNS = {
    ("users", "user_id"),
    ("votes", "vote_id"),
    ("votes", "user_id"),
    ("vote_changes", "vote_id"),
}

VOTE_COLUMNS = [f.name for f in VOTES.fields]
