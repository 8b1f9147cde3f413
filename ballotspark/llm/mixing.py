"""Mixing sources to target weights by fitting a subset of documents to each budget.

Every source has a word budget.  Whole passes over the source are taken while
they fit; for the rest, the documents are counted by exact length, a bounded
knapsack decides how many of each length to take, and a seeded draw picks which.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotspark.llm.common import ROW_ID, numbered, read_table, stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
#: Documents of one source and length are drawn in so many parts, so that a length shared by
#: very many documents is ranked by many tasks.
DRAW_PARTS = 4_096
#: Words that the knapsack distributes exactly, after whole shares have been dealt out.
KNAPSACK_WORDS = 20_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Word budget of each source: rows (source_key, source_size, target).

    ``sources`` has one row (source_key, source_size) per source.  In key order
    the sources weigh ``weights``, repeating.  The budgets share all words by
    weight; none exceeds ``max_passes`` times its source, and what a full
    source cannot use goes to the others by weight.  The common level per unit
    of weight follows from running sums over the sources ordered by the level
    at which each is full, so no loop is needed.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    cycle = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full_at", "source_key")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    leveled = (
        sources.withColumn("weight", cycle)
        .withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("common", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything)["level"])
    )
    return leveled.select("source_key", "source_size", F.least("cap", F.col("weight") * F.col("common")).alias("target"))


def fit_lengths(lengths: Sequence[int], counts: Sequence[int], budget: float, knapsack_words: int = KNAPSACK_WORDS) -> list[int]:
    """How many documents of each length to take so that their words come as near as possible to ``budget``.

    ``lengths`` are distinct and positive.  Each length first gives its
    proportional share, then one more where it fits, longest first, until the
    rest is small; a bounded knapsack over reachable sums fits the rest.
    """
    total = sum(length * count for length, count in zip(lengths, counts))
    if total <= 0 or budget <= 0:
        return [0] * len(lengths)
    share = min(1.0, budget / total)
    taken = [min(count, int(count * share)) for count in counts]
    rest = round(min(budget, total)) - sum(length * k for length, k in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if rest <= knapsack_words:
            break
        more = min(counts[i] - taken[i], (rest - knapsack_words) // lengths[i] + 1, rest // lengths[i])
        taken[i] += more
        rest -= more * lengths[i]
    room = max(0, min(rest, knapsack_words))
    mask, reachable, steps = (1 << (room + 1)) - 1, 1, []
    for i in order:
        left, part = min(counts[i] - taken[i], room // lengths[i]), 1
        while left > 0 and not reachable >> room & 1:
            part = min(part, left)
            steps.append((i, part, reachable))
            reachable |= reachable << part * lengths[i] & mask
            left -= part
            part *= 2
    reached = reachable.bit_length() - 1
    rest -= reached
    for i, part, earlier in reversed(steps):
        if not earlier >> reached & 1:
            taken[i] += part
            reached -= part * lengths[i]
    over = [i for i in order if taken[i] < counts[i] and 0 < lengths[i] - rest < rest]
    if over:
        taken[over[-1]] += 1
    return taken


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("size", ignore_index=True)
    source_size, target = int(histogram["source_size"][0]), float(histogram["target"][0])
    passes = int(target // source_size)
    lengths, counts = histogram["size"].tolist(), histogram["documents"].tolist()
    extra = fit_lengths(lengths, counts, target - passes * source_size)
    return histogram[["source_key", "size"]].assign(passes=passes, extra=extra)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 17, keep: Sequence[str] = ()
) -> DataFrame:
    """Rows (doc_id, size, source_size, target, taken), one per row of ``docs`` (doc_id, text, source).

    ``size`` counts the white-space separated words of the whole text (0 for NULL),
    ``target`` is the word budget of the document's source and ``taken`` the words
    that the mix takes from the document, repeats counted: 0 to ``max_passes``
    times its size.  A NULL source is a source of its own, last in order.
    Documents of equal length are drawn by a hash of ``seed`` and doc_id, so
    reruns agree; rows that repeat a doc_id are drawn one after the other, and those
    without one by their text.  The columns named in ``keep`` are passed through.
    """
    sized = stored(
        docs.select(
            "doc_id",
            *keep,
            F.when(F.col("source").isNull(), "b").otherwise(F.concat(F.lit("a"), "source")).alias("source_key"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), "text")).alias("draw"),
        ).withColumn("part", F.pmod(F.col("draw"), F.lit(DRAW_PARTS))),
        "mix-sizes",
    )
    by_part = stored(sized.groupBy("source_key", "size", "part").agg(F.count("*").alias("documents")), "mix-counts")
    by_length = by_part.groupBy("source_key", "size").agg(F.sum("documents").alias("documents"))
    targets = stored(
        source_targets(by_length.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, max_passes),
        "mix-targets",
    )
    plan = (
        by_length.where("size > 0")
        .join(targets, "source_key")
        .groupBy("source_key")
        .applyInPandas(_fit_source, "source_key string, size long, passes long, extra long")
    )
    earlier = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cuts = by_part.withColumn("earlier", F.coalesce(F.sum("documents").over(earlier), F.lit(0))).join(plan, ["source_key", "size"])
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("draw", "doc_id", *keep))
    extra = (F.col("earlier") + F.col("rank") <= F.col("extra")).cast("long")
    return (
        sized.withColumn("rank", rank)
        .join(cuts.drop("documents"), ["source_key", "size", "part"], "left")
        .join(targets, "source_key")
        .select("doc_id", *keep, "size", "source_size", "target", F.coalesce(F.col("size") * (F.col("passes") + extra), F.lit(0)).alias("taken"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents, with sources weighted 5, 2, 1 in turn, takes from each."""
    return mix_sources(read_table(spark, folder, "documents"))


def repeat_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    rows = numbered(docs)
    copies = mix_sources(rows, keep=[ROW_ID]).where("taken > 0").select(ROW_ID, F.col("taken").alias("mix_taken"), F.col("size").alias("mix_size"))
    repeated = rows.join(copies, ROW_ID)
    times = F.sequence(F.lit(1), (F.col("mix_taken") / F.col("mix_size")).cast("int"))
    return repeated.withColumn("mix_copy", F.explode(times)).select(*[F.col(f"`{c}`") for c in docs.columns])
