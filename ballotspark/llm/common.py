"""Table access, scratch tables and connected components for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.sources.tables import scratch_path, table_path

#: Rows of (id, id)-sized records that a join side may hold and still be broadcast (about 8 MB).
BROADCAST_ROWS = 250_000
#: Column that tells rows apart where a doc_id may be NULL or repeat.
ROW_ID = "_row_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Where ``stored`` notes the tables it makes, while ``noting_scratch`` is in force.
_noted: list[str] | None = None


@contextmanager
def noting_scratch(tables: list[str]) -> Iterator[None]:
    """Add the path of every scratch table made within this block to ``tables``."""
    global _noted
    before, _noted = _noted, tables
    try:
        yield
    finally:
        _noted = before


def release_scratch(spark: SparkSession, tables: list[str]) -> None:
    """Delete scratch tables noted earlier by this process, once nothing reads them any more."""
    while tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, "llm", name, unique=True)
    if _noted is not None:
        _noted.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, stored with a unique number ``ROW_ID`` for every row."""
    return stored(df.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered-rows")


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of the stored table ``df`` when it has at most ``rows`` rows;
    a larger one is left to a shuffled join, which gives the same result."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def connected_components(edges: DataFrame, name: str = "components", max_rounds: int = 50) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns a, b): rows (node, component).

    Nodes without an edge to another node are not listed; edges with a NULL end
    or with equal ends are ignored.  Alternates the "large star" and "small
    star" steps: each node passes the smallest node it knows to its neighbours,
    so every round is one aggregate and one join on the edge list, hubs with
    any number of neighbours included.  Each round is stored in shared scratch
    space.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    signature = None
    for _ in range(max_rounds):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(roots, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        current = stored(small, name)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            break
        signature = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
