"""The corpus operators against brute-force versions on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ballotspark.llm import (
    decontaminate,
    language,
    licenses,
    line_duplicates,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    vector_duplicates,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `count` long, component string, `n` int"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("abcdefgh") + str(draw.randint(0, 400)) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, a shared passage, blank, NULL, very long and repeated rows."""
    base, passage = prose(1, 300), prose(2, 90)
    near = list(base)
    near[150] = "changed"
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(prose(3, 80) + passage), " ".join(passage + prose(4, 60))]
    texts += ["", None, "   \n ", "one", "One", "\n".join([" ".join(prose(5, 12)), "short", " ".join(prose(5, 12)), "short"])]
    texts += [" ".join(prose(6, 60_000)), "ab " * 700]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3).cache()


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts_of(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_repeated_passages_equal_every_window(docs):
    few = docs.dropDuplicates(["doc_id"]).where("doc_id <> 11")
    data = {i: t.encode() for i, t in texts_of(few)}
    seen = {}
    for i, text in data.items():
        for at in range(len(text) - 399):
            seen.setdefault(text[at : at + 400], []).append((i, at))
    cover = {i: np.zeros(len(t), bool) for i, t in data.items()}
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            cover[i][at : at + 400] = True
    for i, r in by_id(repeated_passages.remove_repeated_passages(few)).items():
        kept = bytes(b for b, gone in zip(data[i], cover[i]) if not gone)
        assert (r.n_removed, r.kept_sha256) == (int(cover[i].sum()), hashlib.sha256(kept).hexdigest())


def test_contamination_finds_exact_phrases_and_only_those(spark, docs):
    passage = prose(2, 90)
    items = spark.createDataFrame([(1, " ".join(passage[10:30])), (2, "one"), (3, None), (4, " ".join(prose(9, 20)))], "item_id long, text string")
    found = by_id(decontaminate.contamination(docs, items))
    assert (found[3].n_hit, found[3].n_items, found[3].contaminated) == (20, 1, True)
    assert (found[8].n_hit, found[9].n_hit, found[8].items_sha256) == (1, 1, hashlib.sha256(b"2").hexdigest())
    assert not any(found[i].n_hit for i in (0, 2, 5, 6, 11))
    assert found[11].n_words == 60_000 and found[6].n_words == 0


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_sources(docs.where("doc_id <> 11")).collect()
    assert sum(r["size"] for r in rows) == pytest.approx(sum({r.source_size: r.target for r in rows}.values()))
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    again = mixing.mix_sources(docs.where("doc_id <> 11").repartition(7)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_length_fitting_is_exact_where_a_sum_exists():
    lengths, counts = [3, 5, 11, 40], [4, 3, 2, 5]
    sums = {sum(x * k for x, k in zip(lengths, ks)) for ks in itertools.product(*[range(c + 1) for c in counts])}
    for budget in range(0, 270):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert all(0 <= k <= c for k, c in zip(taken, counts))
        if budget in sums and budget < 40:
            assert sum(x * k for x, k in zip(lengths, taken)) == budget


def test_personal_data_spans_and_digest(spark):
    # Addresses and numbers made up for the test; the card number passes the checksum.
    text = "é mail jo.x@mail.example.test, ip 10.0.0.1 or 300.1.1.1, card 4539 1488 0343 6467, call +1 (555) 010-9999."
    rows = [(1, text), (2, None), (3, ""), (4, "a@b.c%d@e.f")]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    kind, start, end = found[1].spans.split(",")[0].split(":")
    assert (kind, text[int(start) : int(end)]) == ("email", "jo.x@mail.example.test")
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[2].spans == found[3].spans == "" and found[4].n_email == 2


def test_assigned_secrets_and_values_beside_the_same_word(spark):
    # Made-up access tokens; the last one is not quoted.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'{" ".join(prose(i, 5))} token = "{value(i)}" {" ".join(prose(i + 50, 5))}') for i in range(30)]
    rows += [(98, f"my token {value(98)} end"), (99, 'name = "an ordinary title" and id = "1234567890123456"')]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows[:-1]:
        at = text.index(value(i))
        assert found[i].spans == f"secret:{at}:{at + 40}" and found[i].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert "secret" not in found[99].spans


def test_fixed_spans_equal_those_of_plain_patterns(spark, sf001):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
                "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = by_id(personal_data.personal_data(docs))
    for doc_id, text in docs.collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, p in plain.items() for m in re.finditer(p, text or "") if valid(kind, m.group())]
        assert found[doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[doc_id].spans.split(","))


def test_contexts_reveal_identifiers_that_no_pattern_knows(spark):
    # Made-up numbers after a cue word; the last one lacks the international prefix.
    rows = [(i, f"word {i} phonenr: +49 30 1234{i:03d} end") for i in range(30)] + [(99, "my phonenr: 0301234999 end")]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[99].n_phone == 0 and found[99].spans == "phone:12:22"


def test_contexts_are_whole_words_whatever_punctuation_touches_them(spark):
    # Made-up numbers and addresses; dates at the end of a sentence are no personal data.
    rows = [(i, f"x{i} tel:+49 30 1234{i:03d}") for i in range(30)] + [(i, f"{prose(i, 1)[0]} wrote a{i}@mail.example.test. . {prose(i, 2)[1]}") for i in range(30, 60)]
    rows += [(97, "my tel:0301234999"), (98, "my tel: 030 123 4567"), (99, "it ended on 2024-01-01. . Then")]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].spans for i in (97, 98, 99)] == ["phone:7:17", "phone:8:20", ""]


@pytest.mark.parametrize("edits", [1, 2, 4])
def test_banded_distance_equals_levenshtein(spark, edits):
    draw = random.Random(edits)
    word = lambda: "".join(draw.choice("ab") for _ in range(draw.randint(0, 9)))
    df = spark.createDataFrame([(word(), word()) for _ in range(800)], "a string, b string")
    assert df.where(line_duplicates.edit_distance_within(df.a, df.b, edits) != (line_duplicates.F.levenshtein("a", "b") <= edits)).count() == 0


@pytest.mark.parametrize("edits", [1, 2])
def test_close_lines_share_a_signature(spark, edits):
    draw, rows = random.Random(edits), []
    for size in [3, 12, 40, 63, 64, 65, 200] * 20:
        line = other = "".join(draw.choice("abcdé") for _ in range(size))
        for _ in range(edits):
            at = draw.randrange(len(other) + 1)
            other = other[:at] + draw.choice(["", "x"]) + other[at + draw.randint(0, 1) :]
        rows.append((line, other))
    df = spark.createDataFrame(rows, "a string, b string").where(line_duplicates.F.levenshtein("a", "b") <= edits)
    for parts in (None, line_duplicates._fine_parts(edits)):
        one, two = (line_duplicates.line_signatures(df[c], edits, parts) for c in "ab")
        assert df.where(~line_duplicates.F.arrays_overlap(one, two)).count() == 0


def test_variants_of_a_line_link_only_within_the_edits(spark):
    words = prose(8, 30)
    lines = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(30)]
    lines += [lines[4] + "s", lines[9][1:]]
    found = by_id(line_duplicates.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert {i for i, row in found.items() if row.n_dropped} == {30, 31}


def test_first_line_stays_and_near_copies_go(spark):
    line = " ".join(prose(7, 20))
    rows = [(1, f"{line}\nhead"), (2, f"head\n{line[:30]}#{line[31:]}\n{line[:-1]}"), (3, line[:20] + "####" + line[24:]), (4, None), (5, "")]
    found = by_id(line_duplicates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].text for i in range(1, 6)] == [rows[0][1], "head", rows[2][1], None, ""]


def test_short_lines_go_when_they_are_equal(spark):
    rows = [(1, "All rights reserved.\n{\n版权所有\nPage 10"), (2, "{\nAll rights reserved.\n\nPage 11\n版权所有")]
    found = by_id(line_duplicates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].text for i in (1, 2)] == [rows[0][1], "{\n\nPage 11"]


def test_vectors_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + 0.15 * draw.normal(size=(20, 16)), base[:5], 3 * base[:2]])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16)]
    found = {r.vec_id: r for r in vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(points))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (90, 91, 92, 93))


def test_license_notice_with_a_changed_word(spark):
    text = "é x\nLicensed under the apache license version 2.0\nThis works is licensed under the GNU General Public License, version 3."
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "no terms")], "doc_id long, text string")).collect()
    assert [r.license for r in rows] == ["Apache-2.0", "GPL-3.0-only"]
    assert text[rows[0].start : rows[0].end] == "Licensed under the apache license version 2.0"


def test_related_licenses_keep_their_own_names(spark):
    names = [name for name, texts in licenses.NOTICES.items() for _ in texts]
    texts = [text for texts in licenses.NOTICES.values() for text in texts]
    framed = [f"{' '.join(prose(i, 30))}\n# " + text.replace(". ", ".\n# ") + f"\n{' '.join(prose(i + 500, 30))}" for i, text in enumerate(texts)]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(framed)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(rows, key=lambda r: r.doc_id)] == list(enumerate(names))
    assert all(r.coverage == 1 for r in rows)


def test_copies_do_not_crowd_a_language_out_of_its_sample(spark):
    copied, others = " ".join(prose(60, 40)), [" ".join(prose(61 + i, 40)) for i in range(20)]
    rows = [(copied, "a")] * 20_000 + [(text, "a") for text in others] + [("only text", "b")]
    found = language.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"), sample_bytes=1_000)
    assert len(found["a"]) >= 900 and found["b"] == b"only text"
    assert language.fit_dictionaries(spark.createDataFrame([(text, "a") for text in others], "text string, lang string"), sample_bytes=1)["a"]


def test_language_accuracy_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, sf001).where("held_out").join(labels, "doc_id").where("lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_odd_and_empty_tables(spark, docs, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for rows in (docs, docs.limit(0)):
        result = stage[1](spark, rows, folder)
        assert result.columns == docs.columns
        result.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[1:], ids=lambda s: s[0])
def test_stages_keep_rows_whose_doc_id_is_missing_or_repeats(spark, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids = [None, None, 7, 7, 7, 8]
    texts = [" ".join(prose(50 + i, 60)) for i in range(len(ids))]
    # The last row copies the first one of doc_id 7, whose other rows must not go with it.
    rows = [(i, text, "en", "s", None, None, None, None) for i, text in zip([*ids, 7], [*texts, texts[2]])]
    found = [r.text for r in stage[1](spark, spark.createDataFrame(rows, SCHEMA), folder).collect()]
    repeats = stage[0] in ("line deduplication", "near-duplicate removal")
    assert sorted(found) == sorted(texts if repeats else [*texts, texts[2]])
