"""Benchmark decontamination with a distributed positional inverted index.

Benchmark items are cut into phrases of 13 words.  For every phrase the index
stores the positions of its two rarest terms in the corpus; shifted by the
terms' offsets, the lists meet only where the phrase can start, and the other words
are then compared there.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import ROW_ID, broadcast_if_small, numbered, read_table, stored

PHRASE_WORDS = 13
#: Anything but ASCII letters and digits and characters outside ASCII separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; an empty array for NULL."""
    found = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _SEPARATORS), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _raw_words(text: Column) -> Column:
    """Words at the same positions as :func:`words`, in their own case."""
    return F.array_remove(F.split(text, _SEPARATORS), "")


def benchmark_phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Distinct phrases: rows (phrase, item_ids); items shorter than a phrase are one phrase."""
    tokens = items.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - phrase_words + 1, F.lit(1)))
    return (
        tokens.select("item_id", "w", F.explode(starts).alias("s"))
        .select("item_id", F.slice("w", F.col("s"), phrase_words).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Places (doc_id, position, term) of the terms in the stored table ``vocabulary`` (term), positions from 0."""
    # Lower-casing a short word in full is cheap and keeps equal words equal, so it serves to find candidates.
    tokens = docs.select("doc_id", F.posexplode(_raw_words(F.col("text"))).alias("position", "word"))
    return tokens.select("doc_id", "position", F.lower("word").alias("term")).join(broadcast_if_small(vocabulary), "term")


def find_phrases(docs: DataFrame, phrases: DataFrame, near_share: float = 0.8) -> DataFrame:
    """Places where ``phrases`` (phrase, item_ids) occur in ``docs`` (doc_id, text).

    Rows (doc_id, start, length, matched, exact, item_ids), ``start`` counting words from
    1.  ``exact`` rows hold the whole phrase.  The others are proximity
    matches: the two rarest terms stand in their places and at least ``near_share``
    of all terms stand within the phrase's span.
    """
    phrases = stored(phrases.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "word")).withColumn("term", F.lower("word"))
    # Terms are counted before any place is stored: most of them are too common to be looked up.
    frequency = postings(docs, stored(terms.select("term").distinct(), "vocabulary")).groupBy("term").agg(F.count("*").alias("n"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "term", "offset")))
    rarest = (
        terms.join(frequency, "term", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .groupBy("phrase_id")
        .agg(F.slice(ranked, 1, 2).alias("rarest"))
        .where("rarest[0].n > 0")
        .select("phrase_id", F.size("rarest").alias("lists"), F.explode("rarest").alias("r"))
        .select("phrase_id", "lists", "r.term", "r.offset")
    )
    rarest = stored(rarest, "rarest-terms")
    index = stored(postings(docs, stored(rarest.select("term").distinct(), "indexed-terms")), "postings")
    # Lists shifted by their term's offset meet where a phrase may start.
    starts = (
        index.join(broadcast_if_small(rarest), "term")
        .groupBy("doc_id", "phrase_id", (F.col("position") - F.col("offset") + 1).alias("start"))
        .agg(F.count("*").alias("met"), F.first("lists").alias("lists"))
        .where("met >= lists and start >= 1")
    )
    candidates = stored(starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase_id")).alias("starts")), "candidates")
    wanted = broadcast_if_small(stored(candidates.select("doc_id"), "candidate-documents"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").join(candidates, "doc_id")
    longest = phrases.agg(F.max(F.size("phrase"))).first()[0] or 1
    known = broadcast_if_small(phrases.select("phrase_id", "phrase", "item_ids"), 50_000)
    near = lambda c: F.struct(c["start"].alias("start"), c["phrase_id"].alias("phrase_id"), F.slice("w", c["start"], longest).alias("here"))
    matches = (
        texts.select("doc_id", "starts", words(F.col("text")).alias("w"))
        .select("doc_id", F.explode(F.transform("starts", near)).alias("at"))
        .select("doc_id", "at.*")
        .join(known, "phrase_id")
        .withColumn("here", F.slice("here", 1, F.size("phrase")))
        .withColumn("exact", F.col("here") == F.col("phrase"))
        .withColumn("matched", F.when(F.col("exact"), F.size("phrase")).otherwise(F.size(F.array_intersect("here", "phrase"))))
    )
    return matches.where(F.col("exact") | (F.col("matched") >= near_share * F.size(F.array_distinct("phrase")))).select(
        "doc_id", "start", F.size("phrase").alias("length"), "matched", "exact", "item_ids"
    )


def _covered(spans: Column) -> Column:
    """Number of positions in the union of an array of (start, length) structs."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["upto"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(acc["upto"], s["start"] + s["length"]).alias("upto"),
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), step, lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """How much of each document repeats phrases of benchmark ``items`` (item_id, text).

    One row per row of ``docs`` (doc_id, text): n_words, n_hit (words inside any
    phrase occurrence), n_items and items_sha256 (the items met), contaminated
    (at least a twentieth of the words are hit) and n_near_items (items met at least by
    a proximity match).  NULL texts have no words; NULL and empty items match nothing.
    """
    found = find_phrases(docs, benchmark_phrases(items, phrase_words))
    ids = lambda rows: F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(rows, F.col("item_ids"))))).cast("array<string>"))
    hits = found.groupBy("doc_id").agg(
        _covered(F.collect_set(F.when(F.col("exact"), F.struct("start", "length")))).alias("n_hit"),
        ids(F.col("exact")).alias("items"),
        F.size(ids(F.lit(True))).alias("near"),
    )
    counted = docs.select("doc_id", F.coalesce(F.size(_raw_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_met = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items_met).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_met, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near_items"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document with the benchmark table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that are not contaminated with the benchmark table."""
    rows = numbered(docs)
    found = contamination(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(ROW_ID)), ROW_ID, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
