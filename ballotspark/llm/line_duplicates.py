"""Removing repeated lines with a segment-partition edit join.

Two lines within ``edits`` edits share at least one of ``edits`` + 1 segments
unchanged, shifted by no more than the edits around it.  Lines are therefore indexed by
their segments and looked up by the substrings that can be such a segment in a
line of equal or slightly smaller length.  Lines that meet are cut once more, into small
parts, and what still agrees is verified with a banded bit-parallel edit distance.  Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise, product
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import ROW_ID, broadcast_if_small, connected_components, numbered, stored, read_table

#: Lines that differ by one character, such as a digit or a comma, count as the same.
EDITS = 1
#: In shorter lines one character may be the whole difference, so only equal ones count as the same.
MIN_CHARS = 40
#: Still shorter lines are brackets, list marks, rules and the like, which give a text its form.
MIN_BYTES = 5
PAIRS_A_TASK = 250
LINES_A_TASK = 1_000


def edit_distance_within(a: Column, b: Column, edits: int) -> Column:
    """Whether the strings are at most ``edits`` (up to 14) edits apart.

    The dynamic-programming matrix is followed only in a band of 2 * edits + 1 cells around
    the diagonal.  A column of the band is two bit masks, of cells one above and one below
    their upper neighbour, and advances in a few integer operations.
    """
    width = 2 * edits + 2
    every = (1 << width) - 1
    top = 1 << (width - 1)
    bits = lambda c: c.bitwiseAND(F.lit(every).cast("long"))
    flip = lambda c: c.bitwiseXOR(F.lit(every).cast("long"))

    def column(texts: Column, state: Column, i: Column) -> Column:
        left, char = texts["a"], F.get(texts["b"], i)
        same = F.lit(0).cast("long")
        for k in range(2 * edits + 1):
            row = i - edits + k
            hit = F.when(row >= 0, F.get(left, row) == char)
            same = same + F.when(hit, F.lit(1 << (width - 1 - 2 * edits + k))).otherwise(F.lit(0)).cast("long")
        up, down = state["up"], state["down"]
        diagonal = bits((same.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(same).bitwiseOR(down)
        return F.struct(up.alias("up"), down.alias("down"), state["distance"].alias("distance"), diagonal.alias("diagonal"))

    def advance(texts: Column, c: Column, i: Column) -> Column:
        up, down, diagonal = c["up"], c["down"], c["diagonal"]
        right_up = down.bitwiseOR(flip(diagonal.bitwiseOR(up)))
        right_down = diagonal.bitwiseAND(up)
        next_diagonal = F.shiftrightunsigned(diagonal, 1)
        # While the band's last cell is inside the matrix the distance follows the diagonal, then the last row.
        past = i + edits - F.size(texts["a"]) + 1
        cell = F.when(past <= 0, F.lit(top).cast("long")).otherwise(F.expr("0L"))
        row = F.element_at(F.array(*[F.lit(top >> k).cast("long") for k in range(width)]), F.least(F.greatest(past, F.lit(0)), F.lit(width - 1)) + 1)
        along = F.when(diagonal.bitwiseAND(cell) == 0, 1).otherwise(0)
        across = F.when(right_up.bitwiseAND(row) != 0, 1).when(right_down.bitwiseAND(row) != 0, -1).otherwise(0)
        return F.struct(
            right_down.bitwiseOR(flip(next_diagonal.bitwiseOR(right_up))).alias("up"),
            next_diagonal.bitwiseAND(right_up).alias("down"),
            (c["distance"] + F.when(past <= 0, along).otherwise(across)).cast("int").alias("distance"),
        )

    first = F.struct(F.lit(every ^ ((1 << (width - edits - 1)) - 1)).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), F.lit(edits).alias("distance"))

    def follow(texts: Column) -> Column:
        # Here and below, an array of one struct holds values that the expressions inside use many times.
        step = lambda state, i: F.transform(F.array(column(texts, state, i)), lambda c: advance(texts, c, i))[0]
        return F.aggregate(F.sequence(F.lit(0), F.size(texts["b"]) - 1), first, step, lambda state: state["distance"])

    distance = F.transform(F.array(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b"))), follow)[0]
    return (F.abs(F.length(a) - F.length(b)) <= edits) & (F.when(F.least(F.length(a), F.length(b)) <= edits, F.levenshtein(a, b)).otherwise(distance) <= edits)


def _most_pieces_meet(a: Column, b: Column, edits: int) -> Column:
    """Whether all but ``edits`` of the pieces of ``a`` stand in ``b``, shifted by at most ``edits``.

    An edit spoils one piece at most, so this rules out pairs without losing a link.
    """
    pieces = 4 * (edits + 1)
    place = lambda p: F.floor(F.length(a) * p / pieces).cast("int")
    meet = []
    for p in range(pieces):
        start, size = place(p), place(p + 1) - place(p)
        piece = F.substring(a, start + 1, size)
        same = [piece == F.substring(b, start + 1 + shift, size) for shift in range(-edits, edits + 1)]
        meet.append(F.when(reduce(or_, same), 1).otherwise(0))
    return reduce(add, meet) >= pieces - edits


def _shared_parts(edits: int, parts: int) -> list[list[int]]:
    """What two lines within ``edits`` edits can share when one is cut into ``parts`` equal parts.

    At most ``edits`` parts hold an edit; the others are unchanged, but shifted by the edits
    before them.  Each entry is how many characters longer the other line is,
    then (first part, end part, shift) for every unbroken run of unchanged parts.
    """
    found = set()
    for longer in range(edits + 1):
        for edited in combinations(range(parts), edits):
            edges = [-1, *edited, parts]
            runs = [(low + 1, high) for low, high in pairwise(edges) if low + 1 < high]
            for shifts in product(range(-edits, edits + 1), repeat=len(runs)):
                moves = sum(abs(to - at) for at, to in pairwise([0, *shifts, longer]))
                fixed = (runs[0][0] > 0 or shifts[0] == 0) and (runs[-1][1] < parts or shifts[-1] == longer)
                if moves <= edits and fixed:
                    shared = [value for run, shift in zip(runs, shifts) for value in (*run, shift)]
                    found.add((longer, *shared, *[0] * (3 * (edits + 1) - len(shared))))
    return [list(entry) for entry in sorted(found)]


def line_signatures(line: Column, edits: int, parts: int | None = None) -> Column:
    """Hashes of which two lines within ``edits`` edits have at least one in common.

    Lines are cut into ``parts`` parts, by default one more than there are edits, and each hash
    covers the parts that stay when ``edits`` of them are left out.  They are taken
    from the line itself, and from where these parts of a line of the same or a
    slightly smaller length can stand in it.
    """
    count = parts or edits + 1

    def signature(shared: Column | list[int]) -> Column:
        size = F.length(line) - shared[0]
        place = lambda part: F.floor(size * part / count).cast("int")
        hashed = [size]
        for at in range(1, 3 * (edits + 1), 3):
            first, end, shift = shared[at], shared[at + 1], shared[at + 2]
            if isinstance(shared, Column) or first < end:
                hashed += [F.lit(first), F.substring(line, place(first) + shift + 1, place(end) - place(first))]
        return F.xxhash64(*hashed)

    entries = _shared_parts(edits, count)
    # A few hashes are compiled into the stage; hundreds would be too much code for that.
    return F.array(*map(signature, entries)) if parts is None else F.transform(F.lit(entries), signature)


def _fine_parts(edits: int) -> int:
    """Parts for the second look: 64 for one edit, fewer for more edits, whose choices multiply."""
    return edits + max(1, 63 // max(1, edits) ** 2)


def similar_lines(signed: DataFrame, lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of keys whose lines are at most ``edits`` edits apart.

    ``signed`` has rows (key, signature) and ``lines`` rows (key, line).  Lines that share a
    signature are cut again, into many small parts, and only those that still agree in all but
    ``edits`` of these are compared; so variants of one long line, which share a
    half but differ in the rest, do not all meet.  The pairs connect all lines that
    are linked, without naming every link: each line is compared with the first of its
    group, and then only lines of different classes with each other.
    """
    shared = signed.groupBy("signature").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last").select("signature")
    met = broadcast_if_small(stored(signed.join(shared, "signature").select("key").distinct(), "met-lines"))
    texts = stored(lines.join(met, "key").groupBy("key").agg(F.min("line").alias("line")), "line-texts")
    # Each line gives hundreds of hashes, so the lines are dealt out by number and not by size.
    dealt = texts.repartition(1 + texts.count() // LINES_A_TASK, "key")
    fine = stored(dealt.select("key", F.explode(line_signatures(F.col("line"), edits, _fine_parts(edits))).alias("signature")), "fine-signatures")
    hubs = fine.groupBy("signature").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last").drop("last")
    meeting = stored(fine.join(hubs, "signature").distinct(), "line-signatures")
    around = _verified(meeting.where("key <> hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), texts, edits)
    classes = connected_components(around).withColumnRenamed("node", "key")
    classed = meeting.join(classes, "key", "left").select("signature", F.col("key").alias("a"), F.coalesce("component", "key").alias("class_a"))
    other = classed.toDF("signature", "b", "class_b")
    rest = classed.join(other, "signature").where("class_a < class_b").select("a", "b").distinct()
    return around.union(_verified(rest, texts, edits))


def _verified(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    pairs = stored(pairs, "line-pairs")
    both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a").join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
    # Comparing takes far longer than reading, so the pairs are dealt out by number and not by size.
    both = both.repartition(1 + pairs.count() // PAIRS_A_TASK, "a", "b")
    return stored(both.where(_most_pieces_meet(F.col("line_a"), F.col("line_b"), edits)).where(edit_distance_within(F.col("line_a"), F.col("line_b"), edits)).select("a", "b"), "line-links")


def _repeated_places(rows: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Rows (ROW_ID, _dropped): places of the lines of ``rows`` that repeat an earlier one."""
    lines = (
        rows.select(ROW_ID, "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.octet_length(F.trim("line")) >= MIN_BYTES)
        .withColumn("key", F.xxhash64("line"))
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_ID, "place")
    signatures = F.when(F.length("line") >= min_chars, line_signatures(F.col("line"), edits))
    places = stored(lines.select(order.alias("at"), "key", signatures.alias("signatures")), "line-places")
    # A line that stands in many documents is looked up once.
    signed = places.select("key", "signatures").distinct().select("key", F.explode("signatures").alias("signature"))
    classes = broadcast_if_small(connected_components(similar_lines(signed, lines.select("key", "line"), edits)).withColumnRenamed("node", "key"))
    classed = places.join(classes, "key", "left").select("at", F.coalesce("component", "key").alias("class"))
    firsts = classed.groupBy("class").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("class", "first")
    later = classed.join(firsts, "class").where("at <> first")
    return later.groupBy(f"at.{ROW_ID}").agg(F.collect_set("at.place").alias("_dropped"))


def _kept_text() -> Column:
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    return F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep the first of all lines that are equal or linked by up to ``edits`` edits.

    One row per row of ``docs`` (doc_id, text): doc_id, text without the lines that
    repeat an earlier one, n_lines and n_dropped.  Lines end at line feeds; the
    first is the one in the smallest doc_id, then the topmost.  Rows that share a doc_id are
    told apart, and those without one come last.  Lines under ``min_chars``
    characters go only when they are equal, and those under ``MIN_BYTES`` bytes always stay.  A NULL text stays NULL, and one that loses
    every line becomes empty.
    """
    rows = numbered(docs.select("doc_id", "text"))
    return rows.join(_repeated_places(rows, edits, min_chars), ROW_ID, "left").select(
        "doc_id",
        _kept_text().alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without repeated lines; a document that repeats earlier ones line for line goes."""
    rows = numbered(docs)
    cleaned = rows.join(_repeated_places(rows, EDITS, MIN_CHARS), ROW_ID, "left").withColumn("text", _kept_text())
    return cleaned.where(F.col("_dropped").isNull() | F.col("text").rlike(r"\S")).select(*[F.col(f"`{c}`") for c in docs.columns])
