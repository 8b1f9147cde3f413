"""Packing tokenised documents into training sequences of fixed length by best fit.

Documents are range-sorted by length.  In rounds from the longest length to the
shortest, all documents of one length go to the smallest gaps that take them, new
sequences are opened for those that fit nowhere, and the gaps are updated.  Documents and gaps
of equal size are alike, so a round only moves counts; which document takes which gap follows from
its rank among those of its length.  A last sweep over the sorted documents gives each its place.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Callable, Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import read_table, stored

SEQUENCE_TOKENS = 2_048
END_ID = 0
#: Distinct words whose ids a task remembers, how many it has encoded at once, and bytes of text that it splits at once.
REMEMBERED_WORDS = 500_000
ENCODED_WORDS = 10_000
SPLIT_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LETTERS = (_BYTES >= 97) & (_BYTES <= 122)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACES = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_MARKS = np.isin(_BYTES, list(b".,;:!?"))


def best_fit(documents: Mapping[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for documents counted by length, none longer than ``room``.

    Rows (length, first, each, sequence, start): of the documents of that length, those from rank ``first`` up to
    the next row's go ``each`` at a time into ``sequence`` and the ones after it, where the first begins at ``start``.
    """
    plan, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((sequence, count))

    for length in sorted(documents, reverse=True):
        rank, left = 0, documents[length]
        while left:
            place = bisect.bisect_left(sizes, length)
            if place == len(sizes):
                new = -(-left // (room // length))
                leave(room, opened, new)
                opened += new
                continue
            gap = sizes[place]
            sequence, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[place]
            each = min(gap // length, left)
            filled = min(count, left // each)
            plan.append((length, rank, each, sequence, room - gap))
            leave(gap, sequence + filled, count - filled)
            leave(gap - each * length, sequence, filled)
            rank, left = rank + filled * each, left - filled * each
    return plan


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with texts of about ``SPLIT_BYTES`` together; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // SPLIT_BYTES + 0.5 * (sizes > SPLIT_BYTES)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, stop - start)


def _words(raw: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of UTF-8 text and where each begins; A-Z become a-z, and a punctuation mark after a letter begins a word."""
    raw = _LOWER[raw]
    solid = ~_SPACES[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | (_LETTERS[raw[:-1]] & _MARKS[raw[1:]])
    offsets = np.append(np.cumsum(solid, dtype=np.int32)[begins] - 1, solid.sum()).astype(np.int32)
    starts = np.flatnonzero(begins)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[solid])]), starts


def word_encoder(tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Encodes lists of texts: all their ids in a row, and how many each text has.

    Where the tokenizer drops white space and case and parts marks from words, the ids of a text are those of its
    words, so each distinct word is encoded once; otherwise whole texts are encoded.
    """
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    whole, *words = encode(["One, two.\n THREE!", "one", ",", "two", ".", "three", "!"])
    numbers: dict[bytes, int] = {}
    ids, starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(encode([text.decode(errors="replace")])[0], np.int32) for text in texts]
        return np.concatenate([*found, np.empty(0, np.int32)]), np.array([len(f) for f in found], np.int64)

    def numbers_of(words: list[bytes]) -> np.ndarray:
        """Places of distinct words in ``starts``; the ids of new ones are added."""
        nonlocal ids, starts
        if len(numbers) > REMEMBERED_WORDS:
            numbers.clear()
            ids, starts = ids[:0], starts[:1]
        new = [word for word in words if word not in numbers]
        numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
        found, sizes = [ids], [np.diff(starts)]
        for at in range(0, len(new), ENCODED_WORDS):
            encoded = encode([word.decode(errors="replace") for word in new[at : at + ENCODED_WORDS]])
            found.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            sizes.append(np.fromiter(map(len, encoded), np.int64))
        ids, starts = np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))

    def by_word(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        sizes, parts, at = np.zeros(len(texts), np.int64), [ids[:0]], 0
        while at < len(raw):
            stop = min(at + SPLIT_BYTES, len(raw))
            while stop < len(raw) and not _SPACES[raw[stop]]:
                stop += 1
            words, begins = _words(raw[at:stop])
            distinct = words.dictionary_encode()
            used = numbers_of(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
            lengths = starts[used + 1] - starts[used]
            before = np.cumsum(lengths) - lengths
            parts.append(ids[np.repeat(starts[used] - before, lengths) + np.arange(lengths.sum())])
            sizes += np.bincount(np.searchsorted(ends, begins + at, side="right"), lengths, len(texts)).astype(np.int64)
            at = stop
        return np.concatenate(parts), sizes

    return by_word if whole == list(chain.from_iterable(words)) else by_text


def token_pieces(docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids followed by ``end_id``, cut into pieces of at most ``most``.

    Rows (doc_id, piece, start, length, ids); ``ids`` holds little-endian 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode = word_encoder(Tokenizer.from_str(definition.value))
        for batch in chain.from_iterable(map(_slices, batches)):
            ids, sizes = encode([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()])
            ends = np.cumsum(sizes)
            data = np.insert(ids, ends, end_id).astype("<u4").tobytes()
            sizes += 1
            pieces = -(-sizes // most)
            owners = np.repeat(np.arange(len(sizes)), pieces)
            numbers = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = numbers * most
            lengths = np.minimum(most, sizes[owners] - starts)
            offsets = np.concatenate(([0], np.cumsum(lengths) * 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners)), pa.array(numbers, pa.int32()), pa.array(starts), pa.array(lengths)]
                + [pa.array([data[a:b] for a, b in zip(offsets, offsets[1:])], pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (column length, at most ``room``) with the sequence_id and offset that best fit gives them."""
    order = ["length", F.xxhash64(*pieces.columns)]
    # Numbered in sorted order: rows of one length stand in a row within each partition.
    ordered = stored(pieces.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted-pieces")
    runs = ordered.groupBy(F.shiftright("_place", 33), "length").agg(F.min("_place").alias("place"), F.count("*").alias("n")).orderBy("place").collect()
    documents: dict[int, int] = {}
    ranks = []
    for run in runs:
        ranks.append(documents.get(run.length, 0))
        documents[run.length] = ranks[-1] + run.n
    plan = best_fit(documents, room)
    # One entry per partition and length, and per step of the plan.
    shared = pieces.sparkSession.sparkContext.broadcast((
        np.array([run.place for run in runs], np.int64), np.array(ranks, np.int64), np.array(sorted(plan), np.int64).reshape(-1, 5)
    ))

    def sweep(places: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        starts, ranks, steps = shared.value
        places, lengths = places.to_numpy(), lengths.to_numpy()
        run = np.searchsorted(starts, places, side="right") - 1
        rank = ranks[run] + places - starts[run]
        step = np.empty(len(places), np.int64)
        for length in np.unique(lengths):
            low, high = np.searchsorted(steps[:, 0], [length, length + 1])
            own = lengths == length
            step[own] = low + np.searchsorted(steps[low:high, 1], rank[own], side="right") - 1
        _, first, each, sequence, start = steps[step].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": start + (rank - first) % each * lengths})

    placed = F.pandas_udf(sweep, "sequence_id long, offset long")
    return ordered.withColumn("_at", placed("_place", "length")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: rows (sequence_id, length, ids) from packed pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part["ids"])), ""))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of at most ``room`` tokens as best fit finds.

    Rows (doc_id, piece, start, length, ids, sequence_id, offset), one or more per row of ``docs``: only documents
    longer than a sequence are cut.  NULL and empty texts hold nothing but ``end_id``.  Sequences have no gaps between
    pieces; rows that share a doc_id, or have none, are documents of their own.
    """
    return pack(token_pieces(docs, tokenizer_file, room, end_id), room)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of their ids."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The ids stay in the stored table: finding places takes only lengths.
    pieces = stored(token_pieces(read_table(spark, folder, "documents"), vocabulary), "token-pieces")
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
