"""Exact n-gram Jaccard join by shared tokens of document groups.

Documents are sets of word shingles.  Likely copies are first gathered around
hubs and checked, which partitions the documents into groups of similar ones.
Of the tokens of which a qualifying document must share one, those that stand in
several groups are then looked up.  Documents of different groups are compared where
such a token's places leave room for the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import ROW_ID, broadcast_if_small, connected_components, numbered, read_table, stored
from ballotspark.llm.shingles import SHINGLE_WORDS, mix, shingle_set

SIMILARITY_PERCENT = 80
#: Share of the documents whose shingles decide which tokens count as frequent, and how many such tokens are kept.
FREQUENCY_SHARE = 1 / 16
FREQUENT_TOKENS = 1_000_000
HUB_KEYS = 4


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    return batch.column(name).cast(pa.binary()).to_pylist()


def _frequent_tokens(docs: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles met in several documents of a sample, sorted, and how often.  They only
    decide which tokens are looked at first, never which documents are linked."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in _texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))], ["token"])

    sample = docs.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) < int(FREQUENCY_SHARE * (1 << 30))).select("text")
    counts = sample.mapInArrow(tokens, "token long").groupBy("token").count().where("count > 1")
    frequent = counts.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).toPandas()
    tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], frequent["count"].to_numpy(np.int64)[order]


def _describe(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, hubs, tokens) of every document."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_tokens(docs, shingle_words))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        seeds = mix(np.arange(1, 2 * HUB_KEYS + 1, dtype=np.uint64))
        known, counts = frequent.value
        for batch in batches:
            sizes, digests, hubs, prefixes = [], [], [], []
            for text in _texts(batch):
                tokens = shingle_set(text, shingle_words)
                sizes.append(len(tokens))
                digests.append(xxhash.xxh3_128_hexdigest(tokens.tobytes()) if len(tokens) else None)
                least = np.array([mix(tokens ^ seed).min() for seed in seeds] if len(tokens) else [], np.uint64)
                hubs.append(mix(least[::2] * np.uint64(3) + least[1::2] + np.arange(len(least) // 2, dtype=np.uint64)))
                # Sets that are similar enough share one of their first tokens in any common order; rare ones come first.
                first = len(tokens) - -(-percent * len(tokens) // 100) + 1 if len(tokens) else 0
                place = np.searchsorted(known, tokens).clip(max=max(0, len(known) - 1))
                times = np.where(known[place] == tokens, counts[place], 0) if len(known) else np.zeros(len(tokens), np.int64)
                prefixes.append(tokens[np.argsort(times, kind="stable")[:first]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), _lists(hubs), _lists(prefixes)],
                ["doc_id", "n_shingles", "digest", "hubs", "tokens"],
            )

    return docs.mapInArrow(describe, f"doc_id {kind}, n_shingles long, digest string, hubs array<long>, tokens array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts are similar enough, compared in full."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, hub, held = [], None, None
            for a, b, b_id in zip(_texts(batch, "text_a"), _texts(batch, "text_b"), batch.column("b").to_pylist()):
                if b_id != hub:
                    hub, held = b_id, shingle_set(b, shingle_words)
                own = shingle_set(a, shingle_words)
                shared = len(own) + len(held) - len(np.union1d(own, held))
                keep.append(100 * shared >= percent * (len(own) + len(held) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(broadcast_if_small(stored(ids, "compared-documents")), "doc_id")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Classes of similar documents: rows (doc_id, n_shingles, component_id), one per row of ``docs``.

    Documents link when their shingle sets share at least ``percent`` per cent
    of their union; ``component_id`` is the smallest doc_id reachable by links.
    Every link counts: the sample of frequent tokens and the hubs only save
    work.  A text with fewer than ``shingle_words`` words is one shingle; NULL and blank
    texts have none and link with nothing.  ``docs`` needs doc_id and text;
    rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    described = stored(_describe(docs, shingle_words, percent), "shingle-sets")
    twins = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("b"))
    copies = stored(described.select("digest", "n_shingles", F.col("doc_id").alias("a")).join(twins, "digest").select("a", "b", "n_shingles"), "copies")
    # One document stands for all with the same set.
    alone = copies.where("a = b").select(F.col("a").alias("doc_id"), "n_shingles")
    keyed = described.select("doc_id", "hubs").join(alone, "doc_id").select("doc_id", F.explode("hubs").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    around = keyed.join(hubs, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = stored(similar_pairs(stored(around, "hub-pairs"), docs, shingle_words, percent), "hub-links")
    groups = connected_components(links)

    # Only tokens that stand in several groups can link them.
    grouped = alone.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = broadcast_if_small(stored(grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")), "groups"))
    members = described.select("doc_id", "tokens").join(grouped, "doc_id").select("doc_id", "group", F.posexplode("tokens").alias("place", "token"))
    between = members.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    open_tokens = stored(members.drop("group").join(between, "token"), "token-groups").join(grouped, "doc_id")
    other = open_tokens.select("token", F.col("doc_id").alias("b"), F.col("group").alias("group_b"), F.col("n_shingles").alias("n_b"), F.col("place").alias("place_b"))
    # What follows the first shared token in both sets bounds their overlap.
    most = F.least(F.col("n_shingles") - F.col("place"), F.col("n_b") - F.col("place_b"))
    fits = (100 + percent) * most >= percent * (F.col("n_shingles") + F.col("n_b"))
    opened = (
        open_tokens.join(other, "token")
        .where((F.col("group") > F.col("group_b")) & fits)
        .select(F.col("doc_id").alias("a"), "b")
        .distinct()
    )
    more = similar_pairs(stored(opened, "opened-pairs"), docs, shingle_words, percent)
    components = connected_components(copies.select("a", "b").union(links).union(more))
    return described.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, the one with the smallest doc_id; a row without one comes last."""
    rows = numbered(docs)
    classes = near_duplicates(rows.select(F.col(ROW_ID).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW_ID), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_ID)
    firsts = rows.select("doc_id", ROW_ID).join(classes, ROW_ID).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(firsts.select(f"first.{ROW_ID}"), ROW_ID, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
