"""Packing of documents, on texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ballotspark.llm import packing


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def one_by_one(lengths, room):
    """Sequences that best fit opens when it places documents one by one, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else room) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(20))
def test_counts_open_as_many_sequences_as_single_documents(seed):
    draw = random.Random(seed)
    room = draw.choice([7, 30, 100])
    lengths = [draw.randint(1, draw.choice([3, room])) for _ in range(draw.randint(1, 400))] + [5] * draw.choice([0, 200])
    plan = packing.best_fit(Counter(lengths), room)
    ends = {(a[0], a[1]): b[1] for a, b in zip(plan, plan[1:]) if a[0] == b[0]}
    filled = defaultdict(int)
    for length, first, each, sequence, start in plan:
        for rank in range(first, ends.get((length, first), Counter(lengths)[length])):
            here = sequence + (rank - first) // each
            assert filled[here] == start + (rank - first) % each * length
            filled[here] += length
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= room
    assert len(filled) == one_by_one(lengths, room)


TEXTS = ["One two  three\n", "", None, "ΑΣ ΌΣΟΣ é é ́x", "it's <|endoftext|> a<|endoftext|>b", "tab\tnbsp x\x1cy\x85z", "版权所有 12345", "word " * 700, "long " * 9_000, "x" * 5_000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(name, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(packing, "SPLIT_BYTES", 100)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encode = packing.word_encoder(tokenizer)
    for texts in (TEXTS, TEXTS[::-1], [], *[[text] for text in TEXTS]):
        ids, sizes = encode([(text or "").encode() for text in texts])
        expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


def test_sequences_hold_every_document_once(spark):
    draw = random.Random(4)
    texts = TEXTS + [" ".join(draw.choices(["a", "ballot", "counted", "again"], k=draw.randint(0, 900))) for _ in range(300)] + ["same text"] * 400
    rows = [(None if i % 50 == 3 else i % 600, text, 1, 2) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, offset int").repartition(6)
    packed = packing.pack_documents(docs, vocabulary()).persist()
    ids = lambda data: np.frombuffer(data, "<u4").tolist()
    sequences = {r.sequence_id: ids(r.ids) for r in packing.packed_sequences(packed).collect()}
    found, documents = packed.collect(), defaultdict(list)
    for r in found:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == ids(r.ids) and len(ids(r.ids)) == r.length
        if r.doc_id is not None and r.doc_id >= 110 + len(TEXTS):
            documents[r.doc_id].append((r.start, r.piece, ids(r.ids)))
    assert max(map(len, sequences.values())) <= 2_048 and sum(map(len, sequences.values())) == sum(r.length for r in found)
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    cuts = [e[i : i + 2_048] for e in expected for i in range(0, len(e), 2_048)]
    assert Counter(tuple(c) for c in cuts) == Counter(tuple(ids(r.ids)) for r in found)
    assert len(sequences) == one_by_one([len(c) for c in cuts], 2_048)
    for doc_id, pieces in documents.items():
        whole = sum((piece for _, _, piece in sorted(pieces)), [])
        assert whole == expected[doc_id] and [piece for _, piece, _ in sorted(pieces)] == list(range(len(pieces)))


def test_an_empty_table_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert packing.pack_documents(docs, vocabulary()).count() == 0
