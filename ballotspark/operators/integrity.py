"""Integrity audits, schema conformance and quarantine.

Files and DataFrames enforce none of the keys, references and limits the
voting database declares, so each rule becomes an audit that returns the rows
or values breaking it.  Audits aggregate before they join: a reference check
first counts child values (map-side partial aggregation absorbs hot values)
and only then anti-joins the much smaller distinct-value table to the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.functions import code_points, is_uuid
from ballotspark.sources import schemas


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is NULL or held by more than one row."""
    frames = []
    for name, key in schemas.PRIMARY_KEYS.items():
        df = tables[name]
        frames.append(
            df.groupBy(F.col(key).alias("k"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("k").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), F.col("k").cast("string").alias("key_value"), "row_count")
        )
    return _union_all(frames)


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'areas' AS table_name, CAST(area_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM areas GROUP BY area_id HAVING area_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'candidates', CAST(candidate_id AS VARCHAR), count(*)
FROM candidates GROUP BY candidate_id HAVING candidate_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'users', user_id, count(*) FROM users GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'votes', vote_id, count(*) FROM votes GROUP BY vote_id HAVING vote_id IS NULL OR count(*) > 1
"""


def check_unique_emails(users: DataFrame) -> DataFrame:
    """Emails (compared exactly) held by two or more distinct user_ids."""
    return (
        users.select("email", "user_id").where(F.col("email").isNotNull() & F.col("user_id").isNotNull())
        .dropDuplicates()
        .groupBy("email").agg(F.count(F.lit(1)).alias("accounts"))
        .where(F.col("accounts") > 1)
    )


CHECK_UNIQUE_EMAILS_SQL = """
SELECT email, count(DISTINCT user_id) AS accounts FROM users
WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT user_id) > 1
"""


def check_repeat_voters(votes: DataFrame) -> DataFrame:
    """user_ids found on more than one ballot row, rows counted as they stand."""
    return (
        votes.where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("vote_rows"))
        .where(F.col("vote_rows") > 1)
    )


CHECK_REPEAT_VOTERS_SQL = """
SELECT user_id, count(*) AS vote_rows FROM votes WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1
"""

def check_repeat_outliers(detected: DataFrame) -> DataFrame:
    """Voters with more than one row in the outlier table, which declares one row per voter."""
    return (
        detected.where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("outlier_rows"))
        .where(F.col("outlier_rows") > 1)
    )


# Declared references: (label, child table, child column, parent table, parent key).
REFERENCES = [
    ("users.area_id->areas", "users", "area_id", "areas", "area_id"),
    ("candidates.area_id->areas", "candidates", "area_id", "areas", "area_id"),
    ("votes.user_id->users", "votes", "user_id", "users", "user_id"),
    ("votes.candidate_id->candidates", "votes", "candidate_id", "candidates", "candidate_id"),
    ("votes.area_id->areas", "votes", "area_id", "areas", "area_id"),
]


# The same for the tables that jobs write.
OUTPUT_REFERENCES = [
    ("detected_anomalies.vote_id->votes", "detected_anomalies", "vote_id", "votes", "vote_id"),
    ("analyzed_anomalies.vote_id->votes", "analyzed_anomalies", "vote_id", "votes", "vote_id"),
    ("analyzed_anomalies.candidate_id->candidates", "analyzed_anomalies", "candidate_id", "candidates", "candidate_id"),
    ("analyzed_anomalies.area_id->areas", "analyzed_anomalies", "area_id", "areas", "area_id"),
    ("results.candidate_id->candidates", "results", "candidate_id", "candidates", "candidate_id"),
    ("results.area_id->areas", "results", "area_id", "areas", "area_id"),
]


def check_foreign_keys(tables: dict[str, DataFrame], references=tuple(REFERENCES)) -> DataFrame:
    """One row per reference and non-NULL child value that matches no parent key."""
    frames = []
    for label, child, column, parent, key in references:
        counts = (
            tables[child].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parent_keys = tables[parent].select(F.col(key).alias("v")).where(F.col("v").isNotNull())
        frames.append(
            counts.join(parent_keys, "v", "left_anti")
            .select(F.lit(label).alias("reference"), F.col("v").cast("string").alias("value"), "child_rows")
        )
    return _union_all(frames)


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'users.area_id->areas' AS reference, CAST(area_id AS VARCHAR) AS value, count(*) AS child_rows
FROM users WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT area_id FROM areas) GROUP BY area_id
UNION ALL
SELECT 'candidates.area_id->areas', CAST(area_id AS VARCHAR), count(*)
FROM candidates WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT area_id FROM areas) GROUP BY area_id
UNION ALL
SELECT 'votes.user_id->users', user_id, count(*)
FROM votes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'votes.candidate_id->candidates', CAST(candidate_id AS VARCHAR), count(*)
FROM votes WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT candidate_id FROM candidates)
GROUP BY candidate_id
UNION ALL
SELECT 'votes.area_id->areas', CAST(area_id AS VARCHAR), count(*)
FROM votes WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT area_id FROM areas) GROUP BY area_id
"""


def duplicate_vote_rows(votes: DataFrame) -> DataFrame:
    """Distinct ballot rows delivered two or more times (NULL equals NULL)."""
    cols = schemas.VOTE_COLUMNS
    return (
        votes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_VOTE_ROWS_SQL = """
SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid, count(*) AS copies
FROM votes GROUP BY ALL HAVING count(*) > 1
"""


def conflicting_vote_ids(votes: DataFrame) -> DataFrame:
    """vote_ids carried by two or more distinct rows, with distinct and total row counts."""
    cols = schemas.VOTE_COLUMNS
    per_row = votes.where(F.col("vote_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("vote_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("distinct_rows") > 1)
    )


CONFLICTING_VOTE_IDS_SQL = """
WITH r AS (
  SELECT vote_id, user_id, candidate_id, area_id, vote_time, is_valid, count(*) AS n
  FROM votes WHERE vote_id IS NOT NULL GROUP BY ALL
)
SELECT vote_id, count(*) AS distinct_rows, CAST(sum(n) AS BIGINT) AS rows
FROM r GROUP BY vote_id HAVING count(*) > 1
"""


def email_key(c) -> F.Column:
    """Email with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", ""))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts sharing one email once case and surrounding spaces are ignored.

    Each address gathers its distinct ids in one aggregate, so accounts are
    shuffled once.  The id list is part of the answer, not working state.
    """
    return (
        users.select(email_key("email").alias("email_key"), "user_id")
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != "") & F.col("user_id").isNotNull())
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
        .select("email_key", F.size("user_ids").cast("long").alias("accounts"), "user_ids")
        .where(F.col("accounts") > 1)
    )


def _rule_frame(df: DataFrame, table: str, column: str, broken, rule: str) -> DataFrame:
    return (
        df.where(broken)
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                F.lit(rule).alias("rule"), "occurrences")
    )


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct offending values per table and column: too_long, not_uuid, decimal_overflow."""
    frames = []
    for (table, column), limit in schemas.LENGTH_LIMITS.items():
        df = tables[table]
        frames.append(_rule_frame(df, table, column, code_points(column) > limit, "too_long"))
    for table, column in sorted(schemas.UUID_COLUMNS):
        df = tables[table]
        frames.append(_rule_frame(df, table, column, F.col(column).isNotNull() & ~is_uuid(column), "not_uuid"))
    for column in ("latitude", "longitude"):
        df = tables["areas"]
        fits = F.expr(f"try_cast(CAST({column} AS STRING) AS DECIMAL(9,6))")
        frames.append(_rule_frame(df, "areas", column, F.col(column).isNotNull() & fits.isNull(),
                                  "decimal_overflow"))
    return _union_all(frames)


def quarantine_bad_votes(votes: DataFrame, users: DataFrame, candidates: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct ballot rows with the first rule each breaks; clean rows get a NULL reason.

    A single aggregate keyed by vote_id keeps the smallest and largest whole row:
    equal means exactly one distinct row carries the id (that row is the
    answer, with no join back), unequal means the id is repeated and only
    those ids are joined back to list their distinct rows.
    """
    row_cols = [c for c in schemas.VOTE_COLUMNS if c != "vote_id"]
    row = F.struct(*[F.col(c) for c in row_cols])
    by_id = votes.where(F.col("vote_id").isNotNull()).groupBy("vote_id").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    single = by_id.where(F.col("lo") == F.col("hi")).select("vote_id", "lo.*").withColumn("_repeated", F.lit(False))
    repeated_ids = by_id.where(F.col("lo") != F.col("hi")).select("vote_id")
    repeated = (
        votes.join(repeated_ids, "vote_id", "left_semi").dropDuplicates()
        .withColumn("_repeated", F.lit(True))
    )
    null_ids = votes.where(F.col("vote_id").isNull()).dropDuplicates().withColumn("_repeated", F.lit(False))
    rows = single.unionByName(repeated).unionByName(null_ids)

    known_users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_u", F.lit(True))
    known_cands = candidates.select("candidate_id").distinct().withColumn("_c", F.lit(True))
    known_areas = areas.select("area_id").distinct().withColumn("_a", F.lit(True))
    checked = (
        rows.join(known_users, "user_id", "left")
        .join(known_cands, "candidate_id", "left")
        .join(known_areas, "area_id", "left")
    )
    reason = (
        F.when(F.col("vote_id").isNull(), "null_vote_id")
        .when(F.col("_repeated"), "repeated_vote_id")
        .when(F.col("_u").isNull(), "unknown_user")
        .when(F.col("_c").isNull(), "unknown_candidate")
        .when(F.col("_a").isNull(), "unknown_area")
        .when(F.col("vote_time").isNull(), "null_time")
        .when(F.col("is_valid").isNull(), "null_flag")
    )
    return checked.select(*schemas.VOTE_COLUMNS, reason.alias("reason"))


QUARANTINE_BAD_VOTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM votes),
rep AS (SELECT vote_id FROM d WHERE vote_id IS NOT NULL GROUP BY vote_id HAVING count(*) > 1),
r AS (
  SELECT d.*,
    CASE WHEN d.vote_id IS NULL THEN 'null_vote_id'
         WHEN d.vote_id IN (SELECT vote_id FROM rep) THEN 'repeated_vote_id'
         WHEN d.user_id IS NULL OR d.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
         WHEN d.candidate_id IS NULL OR d.candidate_id NOT IN (SELECT candidate_id FROM candidates)
           THEN 'unknown_candidate'
         WHEN d.area_id IS NULL OR d.area_id NOT IN (SELECT area_id FROM areas) THEN 'unknown_area'
         WHEN d.vote_time IS NULL THEN 'null_time'
         WHEN d.is_valid IS NULL THEN 'null_flag' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def classify_source(df: DataFrame, table: str) -> DataFrame:
    """Collapse exact repeats and tag each distinct row with the first rule it breaks.

    Output: the table's columns, ``_copies`` (rows collapsed into this one) and
    ``rule`` (NULL when the row is kept).  Rules in order: null_key,
    duplicate_key, too_long, not_uuid.

    One aggregate keyed by the primary key keeps the smallest and largest
    whole row and the row count: equal rows mean the key holds one distinct
    row (returned directly), unequal rows mean the key is shared, and only
    those keys are joined back to list their distinct rows.
    """
    cols = [f.name for f in schemas.SOURCES[table].fields]
    key = schemas.PRIMARY_KEYS[table]
    row = F.struct(*[F.col(c) for c in cols if c != key])
    by_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("_copies")
    )
    single = by_key.where(F.col("lo") == F.col("hi")).select(key, "lo.*", "_copies", F.lit(False).alias("_shared"))
    shared_keys = by_key.where(F.col("lo") != F.col("hi")).select(key)
    shared = (
        df.join(shared_keys, key, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_shared", F.lit(True))
    )
    null_keys = (
        df.where(F.col(key).isNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_shared", F.lit(False))
    )
    tagged = single.unionByName(shared).unionByName(null_keys)
    too_long = F.lit(False)
    for (t, column), limit in schemas.LENGTH_LIMITS.items():
        if t == table:
            too_long = too_long | F.coalesce(code_points(column) > limit, F.lit(False))
    not_uuid = F.lit(False)
    for t, column in sorted(schemas.UUID_COLUMNS):
        if t == table:
            not_uuid = not_uuid | (F.col(column).isNotNull() & ~is_uuid(column))
    rule = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_shared"), "duplicate_key")
        .when(too_long, "too_long")
        .when(not_uuid, "not_uuid")
    )
    return tagged.select(*cols, "_copies", rule.alias("rule"))


def ingest_counts(classified: DataFrame, table: str) -> DataFrame:
    """rows_read, rows_collapsed, rows_written, rows_quarantined of one classified source."""
    return classified.agg(
        F.sum("_copies").cast("long").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("rows_collapsed"),
        F.count(F.when(F.col("rule").isNull(), 1)).cast("long").alias("rows_written"),
        F.count(F.when(F.col("rule").isNotNull(), 1)).cast("long").alias("rows_quarantined"),
    ).select(F.lit(table).alias("table_name"), "rows_read", "rows_collapsed", "rows_written", "rows_quarantined")


DUPLICATE_ACCOUNTS_SQL = r"""
WITH p AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS email_key, user_id
  FROM users WHERE email IS NOT NULL AND user_id IS NOT NULL
)
SELECT email_key, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM p WHERE email_key <> '' GROUP BY email_key HAVING count(*) > 1
"""

_UUID_RE = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

CONFORM_SCHEMA_SQL = f"""
SELECT 'areas' AS table_name, 'name' AS column_name, name AS value, 'too_long' AS rule, count(*) AS occurrences
FROM areas WHERE length(name) > 100 GROUP BY name
UNION ALL SELECT 'candidates', 'name', name, 'too_long', count(*) FROM candidates WHERE length(name) > 100 GROUP BY name
UNION ALL SELECT 'users', 'first_name', first_name, 'too_long', count(*) FROM users WHERE length(first_name) > 100
  GROUP BY first_name
UNION ALL SELECT 'users', 'last_name', last_name, 'too_long', count(*) FROM users WHERE length(last_name) > 100
  GROUP BY last_name
UNION ALL SELECT 'users', 'email', email, 'too_long', count(*) FROM users WHERE length(email) > 255 GROUP BY email
UNION ALL SELECT 'users', 'user_id', user_id, 'not_uuid', count(*) FROM users
  WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '{_UUID_RE}') GROUP BY user_id
UNION ALL SELECT 'votes', 'vote_id', vote_id, 'not_uuid', count(*) FROM votes
  WHERE vote_id IS NOT NULL AND NOT regexp_matches(vote_id, '{_UUID_RE}') GROUP BY vote_id
UNION ALL SELECT 'votes', 'user_id', user_id, 'not_uuid', count(*) FROM votes
  WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '{_UUID_RE}') GROUP BY user_id
UNION ALL SELECT 'vote_changes', 'vote_id', vote_id, 'not_uuid', count(*) FROM vote_changes
  WHERE vote_id IS NOT NULL AND NOT regexp_matches(vote_id, '{_UUID_RE}') GROUP BY vote_id
UNION ALL SELECT 'areas', 'latitude', CAST(latitude AS VARCHAR), 'decimal_overflow', count(*) FROM areas
  WHERE latitude IS NOT NULL AND TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9,6)) IS NULL GROUP BY latitude
UNION ALL SELECT 'areas', 'longitude', CAST(longitude AS VARCHAR), 'decimal_overflow', count(*) FROM areas
  WHERE longitude IS NOT NULL AND TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9,6)) IS NULL GROUP BY longitude
"""


def _ingest_sql(table: str, key: str, too_long: str, not_uuid: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - count(*) AS rows_collapsed,
       count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined
FROM (
  SELECT d.*, (d.{key} IS NULL OR d.{key} IN (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                             WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)
               OR coalesce({too_long}, false) OR coalesce({not_uuid}, false)) AS bad
  FROM (SELECT DISTINCT * FROM {table}) d
)"""


INGEST_COUNTS_SQL = "\nUNION ALL\n".join([
    _ingest_sql("areas", "area_id", "length(name) > 100", "false"),
    _ingest_sql("candidates", "candidate_id", "length(name) > 100", "false"),
    _ingest_sql("users", "user_id", "length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 255",
                f"NOT regexp_matches(user_id, '{_UUID_RE}')"),
    _ingest_sql("votes", "vote_id", "false",
                f"NOT regexp_matches(vote_id, '{_UUID_RE}') OR NOT regexp_matches(user_id, '{_UUID_RE}')"),
])
