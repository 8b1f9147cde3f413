"""Phrases whose words stand together more often than chance, from suffix subtrees.

Every word starts a suffix that is cut off after the longest phrase length.  One
pass counts the words and the locally frequent word pairs, which tells how large
the subtree under each prefix will be; prefixes are then dealt into groups that
fit in memory, and a prefix that is too large for a group is lengthened by a word.  A
second pass sends every group its suffixes, sorted and counted within blocks of text.
Each group builds its subtree on its own, and the counts of its phrases are the
totals of the leaves below them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotspark.llm.common import read_table, stored
from ballotspark.llm.shingles import mix

MIN_COUNT = 10
#: A phrase goes when a longer one accounts for at least this percentage of its occurrences.
COVERED_PERCENT = 50
TOP_PHRASES = 2_000
#: Bytes of text that are sorted and counted at once.
BLOCK_BYTES = 2 << 20
#: Suffixes whose subtree is built at once.
GROUP_SUFFIXES = 1_000_000
#: Leaves that a group takes in before it merges equal ones.
MERGED_LEAVES = 500_000
#: Lengthened prefixes that tasks are told about; in a corpus with more, groups grow instead.
LONG_PREFIXES = 1_000_000
#: Word pairs that a block reports as possibly too large for a group: those above this share of its words.
PAIR_SHARE = 1 / 4_096
UNLABELLED = "und"

_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
_PIECES = bytes.maketrans(_SEPARATORS + _LETTERS, b"." * len(_SEPARATORS) + _LETTERS.lower())


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Texts of a batch, joined by language into blocks that end between pieces."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text)
    for lang, found in texts.items():
        data, at = b".".join(found), 0
        while at < len(data):
            end = re.compile(rb"[.,;:!?\n-\r]").search(data, at + BLOCK_BYTES)
            stop = end.end() if end else len(data)
            yield lang, data[at:stop]
            at = stop


def _numbered_words(block: bytes) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers of the distinct words of a block from 1, and the number of every word in order; 0 stands between pieces."""
    words = block.translate(_PIECES).replace(b".", b" . ").split()
    numbers = {b".": 0}
    for word in dict.fromkeys(words):
        numbers.setdefault(word, len(numbers))
    return numbers, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _leaves(columns: list[np.ndarray], size: int, counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns`` (values below ``size``) in sorted order, and their total ``counts``."""
    key, bound = columns[0], size
    for column in columns[1:]:
        if bound * size >= 1 << 63:
            key, bound = np.unique(key, return_inverse=True)[1], len(key)
        key, bound = key * size + column, bound * size
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    totals = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
    return [column[order[starts]] for column in columns], totals


def _suffixes(words: np.ndarray, depth: int) -> list[np.ndarray]:
    """The ``depth`` words from every word on; 0 from the end of its piece."""
    columns = [words]
    for step in range(1, depth):
        following = np.concatenate((words[step:], np.zeros(min(step, len(words)), np.int64)))
        columns.append(np.where(columns[-1] == 0, 0, following))
    return [column[words > 0] for column in columns]


def _prefix_counts(docs: DataFrame) -> DataFrame:
    """Rows (lang, phrase, n): every word, and the word pairs that are frequent in some block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block in _blocks(batch):
                numbers, words = _numbered_words(block)
                names = list(numbers)
                single = np.bincount(words, minlength=len(names))[1:]
                pairs, times = _leaves(_suffixes(words, 2), len(names), np.ones(int((words > 0).sum()), np.int64))
                frequent = (times > PAIR_SHARE * len(words)) & (pairs[1] > 0)
                phrases = names[1:] + [names[a] + b" " + names[b] for a, b in zip(*[p[frequent].tolist() for p in pairs])]
                counts = np.concatenate((single, times[frequent]))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts)], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _numbers_of(phrases: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """``phrases`` as keys (a word's number; for pairs, both combined), left out where a word is unknown."""
    found = [[numbers.get(word, 0) for word in phrase.split(b" ")] for phrase in phrases]
    return np.array([sum(n * len(numbers) ** i for i, n in enumerate(reversed(f))) for f in found if all(f)], np.int64)


def _grouped_suffixes(docs: DataFrame, depth: int, groups: dict[str, int], long_prefixes) -> DataFrame:
    """Suffixes of at least two words by group: rows (lang, part, words, leaves), packed per block of text."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block in _blocks(batch):
                numbers, words = _numbered_words(block)
                columns = _suffixes(words, depth)
                columns = [column[columns[1] > 0] for column in columns]
                columns, counts = _leaves(columns, len(numbers), np.ones(len(columns[0]), np.int64))
                names = np.array(list(numbers), object)
                hashes = np.array([zlib.crc32(name) for name in names], np.uint64)
                wide, pairs = long_prefixes.value.get(lang, ([], []))
                spread = mix(hashes[columns[0]])
                longer = np.isin(columns[0], _numbers_of(wide, numbers))
                for i, column in enumerate(columns[1:]):
                    spread = np.where(longer, mix(spread + hashes[column]), spread)
                    if i == 0:
                        longer &= np.isin(columns[0] * len(numbers) + column, _numbers_of(pairs, numbers))
                part = (spread % np.uint64(groups.get(lang, 1))).astype(np.int64)
                order = np.argsort(part, kind="stable")
                rows = {"part": [], "words": [], "leaves": []}
                for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
                    used, local = np.unique(np.stack([column[own] for column in columns]), return_inverse=True)
                    rows["part"].append(int(part[own[0]]))
                    rows["words"].append(b" ".join(names[used]))
                    rows["leaves"].append(np.vstack((local.reshape(depth, -1), counts[own])).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows["part"]), pa.string()), pa.array(rows["part"], pa.int64()), pa.array(rows["words"], pa.binary()), pa.array(rows["leaves"], pa.binary())],
                    ["lang", *rows],
                )

    return docs.mapInArrow(deal, "lang string, part long, words binary, leaves binary")


def _merged(parts: list[np.ndarray], size: int) -> np.ndarray:
    """Leaves of several blocks (a row per word of the suffix, then counts) with equal ones added up."""
    rows = np.concatenate(parts, axis=1)
    columns, counts = _leaves(list(rows[:-1]), size, rows[-1])
    return np.vstack((*columns, counts))


def _subtree(depth: int, min_count: int, long_prefixes):
    """Builds a group's subtree and returns its frequent phrases of two words or more.

    Leaves are merged as they arrive, so that memory holds distinct suffixes and not all their occurrences.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, new = {b".": 0}, [np.zeros((depth + 1, 0), np.int64)], 0
        for batch in batches:
            lang = batch.column("lang")[0].as_py()
            for words, leaves in zip(batch.column("words"), batch.column("leaves")):
                own = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words.as_py().split(b" ")), np.int64)
                rows = np.frombuffer(leaves.as_buffer(), np.int32).reshape(depth + 1, -1)
                parts.append(np.vstack((own[rows[:depth]], rows[depth:])))
                new += rows.shape[1]
                if new > max(MERGED_LEAVES, parts[0].shape[1]):
                    parts, new = [_merged(parts, len(numbers))], 0
        names, rows = list(numbers), _merged(parts, len(numbers))
        del parts
        for length in range(2, depth + 1):
            nodes, below = _leaves(list(rows[:length]), len(names), rows[depth])
            kept = below >= min_count
            if length == 2:
                # The subtree of a lengthened pair is spread over groups, so its parts are added up later.
                kept |= np.isin(nodes[0] * len(names) + nodes[1], _numbers_of(long_prefixes.value.get(lang, ([], []))[1], numbers))
            kept &= nodes[-1] > 0
            phrases = [b" ".join([names[i] for i in node]) for node in zip(*[n[kept].tolist() for n in nodes])]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(below[kept])], ["lang", "phrase", "n"])

    return build


def phrase_counts(docs: DataFrame, max_words: int = 3, min_count: int = MIN_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases and sizes of languages, counted over the whole of ``docs`` (lang, text).

    The first table has rows (lang, phrase, n) for all phrases of up to ``max_words`` words that
    occur at least ``min_count`` times within pieces, the second one rows (lang, n) with all words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNLABELLED)).alias("lang"), "text")
    prefixes = stored(_prefix_counts(docs), "phrase-prefixes")
    single = prefixes.where("instr(phrase, ' ') = 0")
    sizes = stored(single.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    totals = {row.lang: row.n for row in sizes.collect()}
    limit = max(group_suffixes // 8, sum(totals.values()) // LONG_PREFIXES)
    wide: dict[str, tuple[list[bytes], list[bytes]]] = {}
    for row in prefixes.where(F.col("n") > limit).collect():
        wide.setdefault(row.lang, ([], []))[" " in row.phrase].append(row.phrase.encode())
    long_prefixes = docs.sparkSession.sparkContext.broadcast(wide)
    groups = {lang: -(-n // group_suffixes) for lang, n in totals.items()}
    suffixes = _grouped_suffixes(docs, max_words, groups, long_prefixes)
    nodes = suffixes.groupBy("lang", "part").applyInArrow(_subtree(max_words, min_count, long_prefixes), "lang string, phrase string, n long")
    longer = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(single.union(longer).where(F.col("n") >= min_count), "phrases"), sizes


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP_PHRASES,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The ``top`` collocations of each language: rows (lang, rank, phrase, a, l, r, n, score).

    Texts (columns lang, text) are cut into pieces at ``.,;:!?`` and line ends, and into words at spaces and
    tabs, with A-Z lower-cased.  A phrase of 2 to ``max_words`` words occurs ``a`` times.  Cut in two, its parts
    occur ``l`` and ``r`` times; its score is a million times a*a / (l*r), rounded down, at the cut where that is lowest.
    Phrases go when a longer frequent one holds them and occurs at least ``covered_percent`` per cent as often.  ``n``
    counts the words of the language.  NULL and empty texts hold nothing; a NULL lang counts as ``und``.
    """
    counts, sizes = phrase_counts(docs, max_words, min_count, group_suffixes)
    parts = F.split("phrase", " ")
    candidates = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), parts.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")
    )
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    score = F.expr("(a16 * a16 * 1000000BD) div (l16 * r16)")
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumns({"a16": exact("a"), "l16": exact("l"), "r16": exact("r")})
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: F.array_join(F.slice("words", start, length), " ")),
        )
    )
    covered = candidates.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(covered, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of every language of the documents table."""
    return collocations(read_table(spark, folder, "documents"))
