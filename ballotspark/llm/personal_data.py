"""Personal data in texts: fixed patterns, extended by bootstrapped contextual extraction.

Addresses and numbers that fixed patterns find are the seeds.  The words next to
seeds become lexical patterns; pattern and instance scores are then computed
from each other over the whole corpus, and identifier-like tokens beside
words that nearly always stand next to personal data are reported too.  Quoted values
assigned to a name, such as access tokens, are seeds of a kind of their own.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import broadcast_if_small, read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Kinds of seeds: those that the fixed columns count, then secrets.
SEED_KINDS = (*KINDS, "secret")
#: Possessive forms of the patterns, which start only where a match can start, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # At least 16 characters in quotes after = or :, with letters and digits among them.
    "secret": r"(?<=[=:]\x20?[\"'])(?=[A-Za-z_./+=-]*+[0-9])(?=[0-9_./+=-]*+[A-Za-z])[A-Za-z0-9_./+=-]{16,}+(?=[\"'])",
}
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_BETWEEN = r"(?:\x20?-\x20?|[\x20.]|\)[\x20-]?|\x20\()"
#: Numbers written in groups, and tokens with at least six letters or digits, one of them a digit, may be identifiers.
CANDIDATE = (
    rf"(?<![A-Za-z0-9@_-])(?:\(?(?:[0-9]{{1,5}}+{_BETWEEN}){{1,7}}[0-9]++(?![A-Za-z@_])"
    r"|(?=[A-Za-z@_-]*+[0-9])[A-Za-z0-9@_-]{6,}+)"
)
MIN_CANDIDATE = 6
#: What words consist of, for contexts and for counting them alike.
WORD = r"\p{L}\p{M}\p{N}_"
CONTEXT_CHARS = 40


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    digits = F.length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": digits.between(13, 19) & F.call_function("luhn_check", _digits(found)),
        "phone": digits.between(9, 15),
        "secret": F.lit(True),
    }[kind]


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as an array of (start, end, value), in code points."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(between, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.when(pair["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], one).alias("spans")))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda state: state["spans"])


def fixed_spans(text: Column, kind: str) -> Column:
    """Leftmost, non-overlapping and valid matches of one kind."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    found = F.filter(_located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.coalesce(F.when(text.contains(sign), found) if sign else found, none)


def _with_context(text: Column, spans: Column) -> Column:
    """Spans as (start, end, before, after) with the words beside them in lower case.

    Punctuation between is skipped.  A word that the span or the window cuts is none.
    """
    edge = lambda at_edge: F.when(at_edge, " ").otherwise("")

    def beside(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.regexp_extract(F.concat(edge(first == 0), F.substring(text, first + 1, s["start"] - first)), rf"[^{WORD}]([{WORD}]++)[^{WORD}]++$", 1)
        after = F.regexp_extract(F.concat(F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS)), edge(s["end"] + CONTEXT_CHARS >= F.length(text))), rf"^[^{WORD}]++([{WORD}]++)[^{WORD}]", 1)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(before).alias("before"), F.lower(after).alias("after"))

    return F.transform(spans, beside)


def _marked(spans: str, name: str, mark: Column) -> Column:
    """The spans of one kind with a column that marks the kind."""
    return F.transform(spans, lambda s: F.struct(mark.alias(name), s["start"].alias("start"), s["end"].alias("end"), s["before"].alias("before"), s["after"].alias("after")))


def learned_spans(docs: DataFrame, instances: DataFrame, rounds: int = 3, min_support: int = 3, min_score: float = 0.8) -> DataFrame:
    """Candidates (doc_id, kind, start, end) that their contexts mark as personal data.

    A pattern is a word before or after an instance.  Its confidence for a kind
    is the summed score of the instances beside it over all places where the
    word occurs in ``docs``; a candidate's score joins the confidences of its two
    patterns.  Patterns need ``min_support`` seeds.
    """
    sides = F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")), F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    links = stored(instances.select("doc_id", "kind", "start", "end", F.explode(sides).alias("p")).select("doc_id", "kind", "start", "end", "p.*").where("word <> ''"), "pattern-links")
    seeds = links.where("kind is not null").groupBy("side", "word", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= min_support)
    words = broadcast_if_small(stored(seeds.select("word").distinct(), "pattern-words"))
    everywhere = docs.select(F.explode(F.split("text", rf"[^{WORD}]+")).alias("word")).select(F.lower("word").alias("word"))
    patterns = stored(seeds.join(everywhere.join(words, "word").groupBy("word").agg(F.count("*").alias("places")), "word"), "patterns")
    candidates = links.where("kind is null").drop("kind")
    confidence = patterns.select("side", "word", "kind", F.least(F.lit(1.0), F.col("seeds") / F.col("places")).alias("confidence"))
    for _ in range(rounds):
        doubt = F.product(1 - F.col("confidence"))
        scores = stored(candidates.join(confidence, ["side", "word"]).groupBy("doc_id", "start", "end", "kind").agg((1 - doubt).alias("score")), "instance-scores")
        found = candidates.join(scores, ["doc_id", "start", "end"]).groupBy("side", "word", "kind").agg(F.sum("score").alias("more"))
        total = (F.col("seeds") + F.coalesce("more", F.lit(0.0))) / F.col("places")
        confidence = patterns.join(found, ["side", "word", "kind"], "left").select("side", "word", "kind", F.least(F.lit(1.0), total).alias("confidence"))
    best = scores.groupBy("doc_id", "start", "end").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= min_score).select("doc_id", "best.kind", "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in whole texts, one row per row of ``docs`` (doc_id, text).

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the fixed patterns
    find and ``base_sha256`` is the digest of its list; ``spans`` lists these, secrets and the learned spans as
    kind:start:end, by kind and start, in code points with exclusive ends.  A NULL text has none.
    """
    text = F.col("text")
    found = {k: _with_context(text, fixed_spans(text, k)).alias(k) for k in SEED_KINDS}
    long_enough = lambda m: F.length(F.regexp_replace(m["value"], r"[\x20().]", "")) >= MIN_CANDIDATE
    others = F.coalesce(_with_context(text, F.filter(_located(text, CANDIDATE), long_enough)), F.array().cast("array<struct<start:int,end:int,before:string,after:string>>"))
    spans = stored(docs.select("doc_id", *found.values(), others.alias("others")), "personal-data")
    seeds = F.flatten(F.array(*[_marked(k, "kind", F.lit(k)) for k in SEED_KINDS]))
    free = F.filter("others", lambda c: ~F.exists("seeds", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    read = spans.select("doc_id", "others", seeds.alias("seeds")).withColumn("others", free)
    instances = read.select("doc_id", F.explode(F.concat("seeds", _marked("others", "kind", F.lit(None).cast("string")))).alias("i")).select("doc_id", "i.*")
    rank = F.array_position(F.array(*[F.lit(k) for k in SEED_KINDS]), F.col("kind"))
    learned = learned_spans(docs, instances).groupBy("doc_id").agg(F.collect_list(F.struct(rank.alias("rank"), "start", "end")).alias("learned"))

    def listed(entries: Column) -> Column:
        name = lambda e: F.concat_ws(":", F.element_at(F.array(*[F.lit(k) for k in SEED_KINDS]), e["rank"].cast("int")), e["start"], e["end"])
        return F.array_join(F.transform(F.array_sort(entries), name), ",")

    places = lambda k, r: F.transform(k, lambda s: F.struct(F.lit(r).cast("long").alias("rank"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.flatten(F.array(*[places(k, r) for r, k in enumerate(KINDS, 1)]))
    secrets = places("secret", len(SEED_KINDS))
    more = F.coalesce("learned", F.array().cast("array<struct<rank:bigint,start:int,end:int>>"))
    return spans.join(learned, "doc_id", "left").select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.concat(base, secrets, more)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, folder, "documents"))
