"""The following row of the same key, for keys of any size.

A window over a whole key would put a very frequent key into one task.  Rows are
sorted into ranges by key and order instead, so that such a key is spread over several
ranges; only the first row of each range is carried over to the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.sources.tables import stored


def with_next(df: DataFrame, key: str, order: list[str], columns: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` with ``next``, a struct of ``columns`` of the next row with the same ``key``; NULL for its last row.

    ``key`` and the ``order`` columns hold no NULL and together tell all rows apart.
    """
    bounds = [key, *order]
    ranged = df.repartitionByRange(ranges, *bounds) if ranges else df.repartitionByRange(*bounds)
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    row = F.struct(*columns)
    # One row per range, so neither the window nor the broadcast grows with the rows.
    heads = ranged.groupBy("_range").agg(F.min(F.struct(*bounds, row.alias("_row"))).alias("_head"))
    borders = heads.select("_range", F.lead("_head").over(Window.orderBy("_range")).alias("_head"))
    following = F.lead(row).over(Window.partitionBy(key, "_range").orderBy(*order))
    across = F.when(F.col(f"_head.{key}") == F.col(key), F.col("_head._row"))
    return ranged.withColumn("_next", following).join(F.broadcast(borders), "_range").select(*df.columns, F.coalesce("_next", across).alias("next"))
