"""Exact order statistics without sorting or collecting the data.

``values_at_ranks`` finds the values at given ascending ranks of a (possibly
weighted) numeric column.  Each round builds a histogram of a fixed number of
buckets with one aggregation and goes on with the bucket that holds the rank,
so only bucket summaries reach the driver, however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame, value_col: str, ranks: list[int], weight_col: str | None = None, buckets: int = 4096
) -> list[float]:
    """Values at the given 0-based ascending ranks (each row counts ``weight_col`` times)."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    base = df.select(F.col(value_col).cast("double").alias("v"), weight.cast("long").alias("w")).where(
        F.col("v").isNotNull()
    )
    ranks = [int(r) for r in ranks]
    whole = base.agg(F.sum("w").alias("w"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    for r in ranks:
        if not 0 <= r < (whole["w"] or 0):
            raise ValueError(f"rank {r} outside 0..{(whole['w'] or 0) - 1}")
    found: dict[int, float] = {}
    for r in ranks:
        below, bracket = _settle(found, ranks, 0, [whole], r)
        while r not in found:
            below, bracket = _settle(found, ranks, below, _histogram(base, bracket["lo"], bracket["hi"], buckets), r)
    return [found[r] for r in ranks]


def _histogram(base: DataFrame, lo: float, hi: float, buckets: int) -> list:
    """Weight, least and greatest value of each non-empty bucket between ``lo`` and ``hi``, in order.

    The two ends always fall into different buckets, so every bucket is narrower than the bracket.
    """
    # Halved before subtracting, so that the widest bracket does not overflow.
    share = (F.col("v") / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2)
    bucket = F.when(F.col("v") == F.lit(hi), buckets - 1).otherwise(F.least(F.floor(share * (buckets - 1)), F.lit(buckets - 2)))
    scope = base.where(F.col("v").between(lo, hi))
    summary = scope.groupBy(bucket.alias("b")).agg(F.sum("w").alias("w"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    return sorted(summary.collect(), key=lambda row: row["b"])


def _settle(found: dict[int, float], ranks: list[int], below: int, rows: list, rank: int) -> tuple:
    """Note the values of all ``ranks`` that ``rows`` decide; return the row that holds ``rank`` and the weight below it."""
    holder = None
    for row in rows:
        end = below + row["w"]
        for r in ranks:
            if r == below or (below <= r < end and row["lo"] == row["hi"]):
                found[r] = row["lo"]
            elif r == end - 1:
                found[r] = row["hi"]
        if below <= rank < end:
            holder = below, row
        below = end
    return holder


def interpolated_quantile(df: DataFrame, value_col: str, q: float, weight_col: str | None = None) -> tuple[float, int]:
    """Linearly interpolated quantile at position q * (n - 1), and n (the total weight)."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    n = df.where(F.col(value_col).isNotNull()).agg(F.sum(weight).alias("n")).first()["n"] or 0
    if n == 0:
        raise ValueError("cannot take a quantile of no values")
    pos = q * (n - 1)
    r0 = int(pos // 1)
    r1 = min(r0 + 1, n - 1)
    v0, v1 = values_at_ranks(df, value_col, [r0, r1], weight_col)
    frac = pos - r0
    return (v0 + (v1 - v0) * frac if frac else v0), n
