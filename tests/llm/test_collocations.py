"""Collocations against counting every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ballotspark.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def counted(rows, max_words=3, min_count=10, covered=50, top=2_000):
    """The collocations of (lang, text) rows, from counts of all their phrases."""
    phrases, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for length in range(1, max_words + 1):
                phrases[lang].update(zip(*[words[i:] for i in range(length)]))
    result = []
    for lang, found in phrases.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in frequent.items():
            for length in range(2, len(p)):
                for start in range(len(p) - length + 1):
                    inner = p[start : start + length]
                    longer[inner] = max(longer[inner], a)
        ranked = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < covered * a:
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        ranked.sort()
        result += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked[:top])]
    return sorted(result)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    words = ["of", "The", "the", "é", "İx", "a\tb", "new", "york", "city.", "x,", "y;\n", "\x1cq", "hot", "Ünter"]
    texts = [" ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 60))) for _ in range(300)]
    texts += ["hot dog " * 5_000, "big hot dog " * 40, "a.b.c", "...", "", None, " \t ", "one"] + ["same text here"] * 50
    rows = [(i, t, (None, "en", "de", "")[i % 4], "x", 1) for i, t in enumerate(texts)] + [(None, "...", "fr", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("group_suffixes", [collocations.GROUP_SUFFIXES, 40])
def test_collocations_equal_counting_every_phrase(docs, group_suffixes):
    # Small groups lengthen the prefixes of nearly all words and spread the subtrees of frequent pairs.
    found = collocations.collocations(docs, group_suffixes=group_suffixes).collect()
    expected = counted([(r.lang, r.text) for r in docs.collect()])
    assert expected and sorted(map(tuple, found)) == expected


def test_longer_phrases_and_few_places(docs):
    found = collocations.collocations(docs, max_words=4, min_count=5, top=7).collect()
    assert sorted(map(tuple, found)) == counted([(r.lang, r.text) for r in docs.collect()], max_words=4, min_count=5, top=7)


def test_blocks_end_between_pieces(docs, monkeypatch):
    # Leaves of many small blocks are merged many times.
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    monkeypatch.setattr(collocations, "MERGED_LEAVES", 20)
    found = collocations.collocations(docs).collect()
    assert sorted(map(tuple, found)) == counted([(r.lang, r.text) for r in docs.collect()])


def test_an_empty_table_has_no_collocations(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
