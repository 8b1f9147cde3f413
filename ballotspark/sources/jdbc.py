"""Relational database connector: bulk loads in batches and partitioned parallel reads.

Connection settings come from the environment, never from code:
``BALLOTSPARK_JDBC_URL``, ``BALLOTSPARK_JDBC_USER``, ``BALLOTSPARK_JDBC_PASSWORD`` and
optionally ``BALLOTSPARK_JDBC_DRIVER``.  Spark commits each partition of a write on its own,
so a failed append can leave part of the rows written; audit before loading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotspark.sources import schemas
from ballotspark.sources.tables import read_source

ENV_URL = "BALLOTSPARK_JDBC_URL"
ENV_USER = "BALLOTSPARK_JDBC_USER"
ENV_PASSWORD = "BALLOTSPARK_JDBC_PASSWORD"
ENV_DRIVER = "BALLOTSPARK_JDBC_DRIVER"


def connection_properties(env=os.environ) -> tuple[str, dict[str, str]]:
    """URL and properties (user, password, driver) from the environment."""
    url = env.get(ENV_URL)
    if not url:
        raise RuntimeError(f"set {ENV_URL} to the database's JDBC URL")
    props = {}
    for key, name in (("user", ENV_USER), ("password", ENV_PASSWORD), ("driver", ENV_DRIVER)):
        if env.get(name):
            props[key] = env[name]
    return url, props


def write_tables(tables: dict[str, DataFrame], batch_size: int = 10_000, mode: str = "append",
                 num_partitions: int | None = None, env=os.environ) -> None:
    """Write each DataFrame to the database table of the same name, ``batch_size`` rows per insert batch.

    ``num_partitions`` caps the number of concurrent connections.
    """
    url, props = connection_properties(env)
    for name, df in tables.items():
        out = df.coalesce(num_partitions) if num_partitions else df
        (out.write.format("jdbc").option("url", url).option("dbtable", name)
         .option("batchsize", int(batch_size)).options(**props).mode(mode).save())


def range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that together hold every row exactly once: ranges of ``column``
    cut at ``boundaries`` (sorted, distinct), plus one clause for NULL."""
    cuts = sorted(set(boundaries))
    for b in cuts:
        if "'" in b:
            raise ValueError("boundaries may not contain quotes")
    if not cuts:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < '{cuts[0]}'"]
    preds += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= '{cuts[-1]}'")
    preds.append(f"{column} IS NULL")
    return preds


def uuid_cuts(ranges: int) -> list[str]:
    """Whole UUIDs that cut the key space into ``ranges`` equal ranges; a uuid column accepts no shorter text."""
    return [f"{(i << 32) // ranges:08x}-0000-0000-0000-000000000000" for i in range(1, ranges)]


def read_votes(spark: SparkSession, table: str = "votes", ranges: int = 16, boundaries: list[str] | None = None,
               env=os.environ) -> DataFrame:
    """Read the votes table as ``ranges`` parallel ranges of vote_id, or those cut at
    ``boundaries`` (one task per range, and one for NULL)."""
    url, props = connection_properties(env)
    preds = range_predicates("vote_id", uuid_cuts(ranges) if boundaries is None else boundaries)
    props = {**props, "preferTimestampNTZ": "true"}
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.VOTES.fields])


def database_roundtrip(spark: SparkSession, source_dir: str, batch_size: int = 10_000) -> DataFrame:
    """Load the four source tables into the database, then read votes back in ranges."""
    tables = {n: read_source(spark, source_dir, n) for n in ("areas", "candidates", "users", "votes")}
    write_tables(tables, batch_size=batch_size, mode="overwrite")
    return read_votes(spark)
