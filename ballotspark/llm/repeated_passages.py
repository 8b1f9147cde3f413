"""Removing byte strings that occur more than once, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through the first ``window`` bytes, from coarse digits to
fine ones, and only those whose digits so far occur more than once go on to
the next pass; suffixes that are equal after the last pass are the repeated windows.

The first digit is 200 bytes long.  Every 400-byte window holds a start where
the text's rolling hash is smallest; equal windows choose equal starts, so
only these starts need the first pass, about one for a hundred bytes.  A run
of neighbouring windows leaves the passes early when the bytes of the whole
run occur elsewhere: it is repeated in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import broadcast_if_small, read_table, stored
from ballotspark.llm.shingles import mix

WINDOW_BYTES = 400
#: Windows that share a digit in the second pass.
RUN = 16
_SEGMENT = 1 << 22
_BLOCK_SCHEMA = "doc_id {kind}, at long, low long, high long, core long, hull long"


def _key(data: memoryview, start: int, end: int) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(data[start:end]) - (1 << 63)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours, from running minima within blocks."""
    full = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    behind = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _anchors(data: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """(anchor, first window, last window) for each run of windows that choose the same anchor."""
    depth = window // 2
    width = window - depth + 1
    for base in range(0, len(data) - window + 1, _SEGMENT):
        part = np.frombuffer(data, np.uint8, min(_SEGMENT + window - 1, len(data) - base), base)
        count = len(part) - depth + 1
        grams = np.lib.stride_tricks.sliding_window_view(part, 8)[:count]
        hashes = mix(np.ascontiguousarray(grams).view(np.uint64).ravel())
        places = np.arange(count, dtype=np.uint64)
        low_bits = np.uint64((1 << 24) - 1)
        chosen = (_sliding_least((hashes & ~low_bits) | places, width) & low_bits).astype(np.int64)
        firsts = np.flatnonzero(np.diff(chosen, prepend=-1))
        lasts = np.append(firsts[1:], len(chosen)) - 1
        yield from zip((chosen[firsts] + base).tolist(), (firsts + base).tolist(), (lasts + base).tolist())


def _batch(ids: pa.Array, owners: list[int], rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(owners, pa.int64())), *[pa.array(c) for c in columns]], ["doc_id", "at", "low", "high", "core", "hull"]
    )


def _first_digits(docs: DataFrame, window: int) -> DataFrame:
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                view = memoryview(text or b"")
                for at, low, high in _anchors(text or b"", window):
                    owners.append(i)
                    rows.append((at, low, high, _key(view, at, at + window // 2), _key(view, low, high + window)))
            yield _batch(batch.column("doc_id"), owners, rows)

    return docs.mapInArrow(digits, _BLOCK_SCHEMA.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def _next_digits(docs: DataFrame, undecided: DataFrame, window: int, run: int) -> DataFrame:
    """Cut undecided runs of windows into runs of up to ``run``, counted from their anchor."""

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows = [], []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for i, (text, runs) in enumerate(zip(texts, batch.column("runs").to_pylist())):
                view = memoryview(text)
                for r in runs:
                    at = r["at"]
                    for step in range((at - r["high"]) // run, (at - r["low"]) // run + 1):
                        first, last = at - (step + 1) * run + 1, at - step * run
                        low, high = max(first, r["low"]), min(last, r["high"])
                        owners.append(i)
                        # Bytes that all windows of the step have in common, and bytes of any of the run's own windows.
                        rows.append((at, low, high, _key(view, last, first + window), _key(view, low, high + window)))
            yield _batch(batch.column("doc_id"), owners, rows)

    runs = undecided.groupBy("doc_id").agg(F.collect_list(F.struct("at", "low", "high")).alias("runs"))
    joined = docs.join(runs, "doc_id").select("doc_id", "text", "runs")
    return joined.mapInArrow(digits, _BLOCK_SCHEMA.format(kind=docs.schema["doc_id"].dataType.simpleString()))


def _sorted_out(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated in full, and runs for the next pass.

    Of runs with the same bytes one stands for all in the next pass, and only
    where another run that shares its digit is still undecided.
    """
    blocks = stored(blocks, "digits")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    # Stored first, so that the join can split a digit that a large share of all runs has.
    cores = broadcast_if_small(stored(cores, "repeated-digits"))
    equal = stored(blocks.join(cores, "core"), "equal-digits")
    one = F.min(F.struct("doc_id", "at", "low", "high")).alias("one")
    hulls = stored(equal.groupBy("core", "hull").agg(F.count("*").alias("n"), one), "distinct-runs")
    whole = equal.join(hulls.where("n > 1").select("hull"), "hull", "left_semi").select("doc_id", "low", "high")
    undecided = hulls.where("n = 1").select("core").distinct()
    return whole, hulls.join(undecided, "core").select("one.*")


def repeated_windows(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Runs (doc_id, low, high) of window starts whose ``window`` bytes also start elsewhere in ``docs``."""
    repeated, undecided = _sorted_out(_first_digits(docs, window))
    for run in (RUN, 1):
        found, undecided = _sorted_out(_next_digits(docs, undecided, window, run))
        repeated = repeated.union(found)
    return repeated


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte inside a ``window``-byte string that occurs more than once.

    One row per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256, and the runs themselves as ``spans`` of (start, end) bytes.  Texts are
    judged as UTF-8 bytes as they were given, both occurrences of a string go,
    and strings do not cross documents.  NULL is an empty text, texts shorter
    than ``window`` stay whole, and rows without a doc_id are left out.  Digits are compared
    by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = repeated_windows(docs, window).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("runs"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            out = []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), texts, batch.column("runs").to_pylist()):
                text, spans = text or b"", []
                for r in found or []:
                    if spans and r["low"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], r["high"] + window)
                    else:
                        spans.append({"start": r["low"], "end": r["high"] + window})
                kept, at = hashlib.sha256(), 0
                for span in spans:
                    kept.update(text[at : span["start"]])
                    at = span["end"]
                kept.update(text[at:])
                removed = sum(span["end"] - span["start"] for span in spans)
                out.append((doc_id, len(text), removed, len(spans), kept.hexdigest(), spans))
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types)], names)

    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        keep, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
