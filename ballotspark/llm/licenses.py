"""Finding licence notices: winnowed fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ballotspark.llm.common import read_table
from ballotspark.llm.license_texts import NOTICES
from ballotspark.llm.shingles import windows, word_hashes

GRAM_WORDS = 3
WINNOW = 4
BAND = 8
#: A candidate place shows one in so many of a notice's fingerprints, at least.
SUPPORT = 10


def winnow(grams: np.ndarray, width: int = WINNOW) -> np.ndarray:
    """Positions of the least fingerprint in every run of ``width``."""
    width = min(width, len(grams))
    if not width:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def align(template: np.ndarray, words: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, start, end) of the best alignment of ``template`` inside ``words``.

    ``words`` starts up to ``band`` words before the expected place.  A match earns
    one, a skipped or changed word costs a half; cells further than ``band`` from
    the diagonal are not looked at.
    """
    best = (0.0, 0, 0, 0)
    row: dict[int, tuple[float, int, int]] = {}
    for i, want in enumerate(template):
        now: dict[int, tuple[float, int, int]] = {}
        for j in range(max(0, i), min(len(words), i + 2 * band + 1)):
            score, matched, start = max(row.get(j - 1, (0.0, 0, j)), (0.0, 0, j))
            if words[j] == want:
                cell = (score + 1, matched + 1, start)
            else:
                cell = (score - 0.5, matched, start)
            for other in (row.get(j), now.get(j - 1)):
                if other and other[0] - 0.5 > cell[0]:
                    cell = (other[0] - 0.5, other[1], other[2])
            if cell[0] > 0:
                now[j] = cell
                if cell[0] > best[0]:
                    best = (cell[0], cell[1], cell[2], j + 1)
        row = now
    return best[1:]


def scan_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, min_coverage: float = 0.8) -> DataFrame:
    """Licence notices in whole texts: rows (doc_id, license, coverage, start, end).

    ``coverage`` is the share of the notice's words that the text repeats in
    order, at least ``min_coverage``; ``start`` and ``end`` are code points of the text.  Case and
    punctuation are ignored.  Where notices overlap, the one with the most
    matched words stays, less those that the text lacks (then the first in alphabetical order).  NULL and empty
    texts have no notices; rows that repeat are scanned each on its own.
    """
    templates = []
    for name, texts in sorted(notices.items()):
        templates += [(name, word_hashes(text.encode(), letters_only=True)[0]) for text in texts]
    index: dict[int, list[tuple[int, int]]] = {}
    needed = []
    for t, (_, words) in enumerate(templates):
        grams = windows(words, min(GRAM_WORDS, len(words)))
        chosen = winnow(grams)
        needed.append(max(1, len(chosen) // SUPPORT))
        for at in chosen:
            index.setdefault(int(grams[at]), []).append((t, int(at)))
    fingerprints = np.array(sorted(index), np.uint64)

    def notices_in(text: str) -> list[tuple[str, float, int, int]]:
        data = text.encode("utf-8", "surrogatepass")
        words, starts, ends = word_hashes(data, letters_only=True)
        grams = windows(words, GRAM_WORDS)
        if not len(grams) or not len(fingerprints):
            return []
        places = np.flatnonzero(fingerprints[np.searchsorted(fingerprints, grams).clip(max=len(fingerprints) - 1)] == grams)
        support = Counter((t, int(p) - at) for p in places for t, at in index[int(grams[p])])
        found, tried = [], set()
        for t, at in sorted(support):
            # Fingerprints of one notice lie on nearby diagonals, as far as the band reaches.
            if sum(support.get((t, at + step), 0) for step in range(-BAND, BAND + 1)) < needed[t] or (t, max(0, at)) in tried:
                continue
            at = max(0, at)
            tried.add((t, at))
            name, template = templates[t]
            base = max(0, at - BAND)
            matched, first, end = align(template, words[base : at + len(template) + BAND])
            if matched >= min_coverage * len(template):
                found.append((len(template) - 2 * matched, name, matched / len(template), base + first, base + end))
        kept: list[tuple] = []
        for hit in sorted(set(found)):
            if all(hit[4] <= other[3] or hit[3] >= other[4] for other in kept):
                kept.append(hit)
        point = lambda byte: len(data[:byte].decode("utf-8", "surrogatepass"))
        return [(name, share, point(starts[a]), point(ends[b - 1])) for _, name, share, a, b in sorted(kept, key=lambda h: h[3])]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *hit) for i, text in zip(batch["doc_id"], batch["text"]) if text for hit in notices_in(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
