"""Language identification by compression.

A text compresses best against a dictionary of its own language.  For every
language a raw-content zstandard dictionary is cut from a bounded sample of
labelled documents; each text is then compressed with every dictionary and the
smallest result names the language.  When the best two sizes are nearly equal
the prediction is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import ROW_ID, numbered, read_table

UNDETERMINED = "und"
#: Texts are compressed in blocks, each starting from the dictionary, so that long texts
#: keep being compared with the language samples and not with their own beginning.
BLOCK_BYTES = 16_384
LEVEL = 6
#: Texts of up to so many bytes are compressed at a level that searches harder for short matches.
SHORT_BYTES = 2_048
SHORT_LEVEL = 12
_LETTER = re.compile(r"[^\W\d_]")


def fit_dictionaries(
    labelled: DataFrame, sample_bytes: int = 98_304, excerpt_chars: int = 1_500, seed: int = 11
) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from columns ``text`` and ``lang``.

    The sample is bounded: excerpts of ``excerpt_chars`` characters from a
    hash-chosen share of each language's distinct excerpts, at least one, up to ``sample_bytes``
    per language.  Copies count once.  Rows with a NULL text or language are ignored.  The same rows
    give the same dictionaries in any order and partitioning.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null and text <> ''")
    excerpt = F.substring("text", 1, excerpt_chars)
    key = F.xxhash64(F.lit(seed), excerpt)
    draw = F.pmod(key, F.lit(1 << 30)) / float(1 << 30)
    distinct = rows.groupBy("lang", key.alias("key"), draw.alias("draw")).agg(F.max(F.length(excerpt)).alias("chars"))
    sizes = distinct.groupBy("lang").agg(F.sum("chars").alias("chars"), F.min("draw").alias("least")).collect()
    # The excerpt with the smallest draw is always taken.
    shares = {r.lang: max(r.least, min(1.0, 2.0 * sample_bytes / r.chars)) for r in sizes}
    if not shares:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    excerpts = (
        rows.select("lang", excerpt.alias("excerpt"), draw.alias("draw"), share.alias("share"))
        .where("draw <= share")
        .groupBy("lang", "excerpt")
        .agg(F.min("draw").alias("draw"))
    )
    parts: dict[str, list[bytes]] = {}
    room = dict.fromkeys(shares, sample_bytes)
    for r in sorted(excerpts.collect(), key=lambda r: (r.draw, r.excerpt)):
        piece = r.excerpt.lower().encode()[: room[r.lang]]
        parts.setdefault(r.lang, []).append(piece)
        room[r.lang] -= len(piece)
    return {lang: b"\n".join(pieces) for lang, pieces in sorted(parts.items())}


def _predictor(dictionaries: dict[str, bytes], min_margin: float):
    def compressed_sizes(text: str, coders: dict) -> dict[str, int]:
        data = text.lower().encode("utf-8", "surrogatepass")
        level = SHORT_LEVEL if len(data) <= SHORT_BYTES else LEVEL
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return {lang: sum(len(coders[lang, level].compress(b)) for b in blocks) for lang in dictionaries}

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        coders = {}
        for lang, content in dictionaries.items():
            for level in (LEVEL, SHORT_LEVEL):
                samples = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                samples.precompute_compress(level=level)
                coders[lang, level] = zstandard.ZstdCompressor(
                    level=level, dict_data=samples, write_content_size=False, write_dict_id=False, write_checksum=False
                )
        for batch in batches:
            out = []
            for text in batch["text"]:
                if text is None or not coders or not _LETTER.search(text):
                    out.append((UNDETERMINED, 0.0, True))
                    continue
                ranked = sorted((size, lang) for lang, size in compressed_sizes(text, coders).items())
                best, second = ranked[0], ranked[min(1, len(ranked) - 1)]
                margin = (second[0] - best[0]) / second[0] if len(ranked) > 1 else 1.0
                out.append((best[1], min(1.0, margin), margin < min_margin))
            found = pd.DataFrame(out, columns=["lang_pred", "score", "rejected"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    return predict


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """Rows (doc_id, lang_pred, score, rejected), one per row of ``docs`` (doc_id, text).

    ``score`` is the share by which the best dictionary beats the second (0 to 1).
    ``rejected`` marks margins under ``min_margin``, and texts that are NULL, have
    no letter, or meet no dictionary at all; those get the language ``und`` and
    score 0.  Equal sizes go to the first language in alphabetical order.  Whole
    texts are compressed, whatever their length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        _predictor(dictionaries, min_margin), f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    )


def held_out() -> F.Column:
    """A fifth of the documents, chosen by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    dictionaries = fit_dictionaries(docs.where(~held_out()))
    return identify_language(docs, dictionaries).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose language could be identified."""
    dictionaries = fit_dictionaries(docs.where(~held_out()))
    rows = numbered(docs)
    found = identify_language(rows.select(F.col(ROW_ID).alias("doc_id"), "text"), dictionaries)
    return rows.join(found.where("rejected").select(F.col("doc_id").alias(ROW_ID)), ROW_ID, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
