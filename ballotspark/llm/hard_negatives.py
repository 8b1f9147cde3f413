"""Hard negatives for training embeddings, found by angular triangle filtering.

Every vector is rounded to integers, and its angles to a few reference directions
are stored.  The angle between two vectors lies between the difference and the sum
of their angles to any reference, which gives an interval for their cosine and, times both
lengths, bounds for their score.  Vectors are sorted by angle into blocks, so that a block has
narrow windows of angles; integer scores are computed only where a block's bounds overlap
the scores that an anchor looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Scores of hard negatives, in per cent of the positive's score.
LOWEST_PERCENT = 80
HIGHEST_PERCENT = 100
REFERENCES = 16
BLOCK_ROWS = 1_024
ANCHOR_ROWS = 256
#: Blocks whose bounds are compared with a group of anchors at once.
PAGE_BLOCKS = 2_048
#: Squared lengths stay below this, so that no score leaves 64 bits.
MAX_SQUARE = 1 << 55
#: Room for rounding in angles (radians) and in scores (relative to both lengths).
ANGLE_SLACK = 1e-6
SCORE_SLACK = 1e-9
_NONE = np.iinfo(np.int64).min


def _rounded(embedding: list | None, scale: int) -> np.ndarray | None:
    """Components times ``scale``, rounded down; None for vectors that take no part."""
    if embedding is None or None in embedding:
        return None
    values = np.floor(scale * np.asarray(embedding, np.float64))
    return values.astype(np.int32) if np.isfinite(values).all() and (values**2).sum() < MAX_SQUARE else None


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of integer ``vectors`` to unit ``references``, and their lengths."""
    values = vectors.astype(np.float64)
    lengths = np.sqrt((values**2).sum(axis=1))
    return np.arccos(np.clip(values @ references.T / np.maximum(lengths, 1e-300)[:, None], -1, 1)), lengths


def _references(vectors: DataFrame, scale: int, count: int, seed: int) -> dict[int, np.ndarray]:
    """Reference directions by vector size: ``count`` vectors drawn by a hash, the axes where there are too few."""
    drawn = vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(count).select("embedding").collect()
    found: dict[int, list[np.ndarray]] = {}
    for row in drawn:
        values = _rounded(row.embedding, scale)
        if values is not None and values.any():
            found.setdefault(len(values), []).append(values / np.linalg.norm(values.astype(np.float64)))
    return {size: np.stack(rows) for size, rows in found.items()}


def _described(vectors: DataFrame, references: dict[int, np.ndarray], scale: int) -> DataFrame:
    """Rounded vectors with their angles to all references and the nearest one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_rounded(v, scale) for v in batch.column("embedding").to_pylist()]
            sizes = np.array([-1 if v is None else len(v) for v in values], np.int64)
            for size in np.unique(sizes[sizes >= 0]):
                rows = np.flatnonzero(sizes == size)
                own = np.stack([values[i] for i in rows])
                angles, _ = _angles(own, references.get(int(size), np.eye(1, size)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(rows)) for c in ("vec_id", "label", "anchor")]
                    + [pa.array(np.full(len(rows), size)), pa.array([v.tobytes() for v in own], pa.binary()), pa.array([a.tobytes() for a in angles], pa.binary())]
                    + [pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))],
                    ["vec_id", "label", "anchor", "size", "vector", "angles", "nearest", "angle"],
                )

    return vectors.mapInArrow(describe, "vec_id long, label string, anchor boolean, size long, vector binary, angles binary, nearest long, angle double")


def _matrix(column, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), width) if width else np.zeros((len(column), 0), kind)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[dict[str, list]]:
    """Neighbouring rows that agree in ``keys``, at most so many at once."""
    held: dict[str, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if held and (len(held["vec_id"]) == most or any(held[k][0] != row[k] for k in keys)):
                yield held
                held = {}
            for name, value in row.items():
                held.setdefault(name, []).append(value)
    if held:
        yield held


def _blocks(described: DataFrame) -> DataFrame:
    """Vectors of one label, sorted by angle and packed: a block's first vec_id names it."""
    order = ["size", "label", "nearest", "angle", "vec_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["size", "label"], BLOCK_ROWS):
            vectors = _matrix(run["vector"], np.int32, run["size"][0])
            angles = _matrix(run["angles"], np.float64, len(run["angles"][0]) // 8)
            lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_pylist([{
                "block": run["vec_id"][0], "size": run["size"][0], "label": run["label"][0],
                "ids": np.array(run["vec_id"], np.int64).tobytes(), "vectors": vectors.tobytes(), "anchors": np.flatnonzero(run["anchor"]).tolist(),
                "least": angles.min(axis=0).tobytes(), "most": angles.max(axis=0).tobytes(), "shortest": lengths.min(), "longest": lengths.max(),
            }], schema)

    fields = {"block": pa.int64(), "size": pa.int64(), "label": pa.string(), "ids": pa.binary(), "vectors": pa.binary(), "anchors": pa.list_(pa.int64())}
    schema = pa.schema(fields | {"least": pa.binary(), "most": pa.binary(), "shortest": pa.float64(), "longest": pa.float64()})
    return described.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack,
        "block long, size long, label string, ids binary, vectors binary, anchors array<long>, least binary, most binary, shortest double, longest double",
    )


def _scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; in doubles while these hold every partial sum."""
    longest = [float((v.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for v in (one, other)]
    kind = np.float64 if longest[0] * longest[1] < 2.0**104 else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def _anchors(blocks: DataFrame, positives: int) -> DataFrame:
    """Anchors with the lowest score that their last positive can have, taken from their own block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                places = np.array(row["anchors"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = _matrix([row["vectors"]], np.int32, row["size"] * len(ids)).reshape(len(ids), -1)
                scores = _scores(vectors[places], vectors)
                scores[np.arange(len(places)), places] = _NONE
                floors = np.sort(scores, axis=1)[:, -positives] if len(ids) > positives else np.full(len(places), _NONE)
                yield pa.RecordBatch.from_arrays([pa.array(ids[places]), pa.array(floors)], ["vec_id", "floor"])

    return blocks.where("size(anchors) > 0").mapInArrow(find, "vec_id long, floor long")


def _anchor_groups(anchors: DataFrame) -> DataFrame:
    """Similar anchors packed together, with the scores each looks for (arrays lows and highs of equal length)."""
    order = ["size", "nearest", "angle", "vec_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["size"], ANCHOR_ROWS):
            yield pa.RecordBatch.from_pylist([{
                "team": run["vec_id"][0], "size": run["size"][0], "team_ids": run["vec_id"], "team_labels": run["label"],
                "team_vectors": b"".join(run["vector"]), "team_angles": b"".join(run["angles"]), "lows": run["lows"], "highs": run["highs"],
            }], schema)

    fields = {"team": pa.int64(), "size": pa.int64(), "team_ids": pa.list_(pa.int64()), "team_labels": pa.list_(pa.string())}
    lists = pa.list_(pa.list_(pa.int64()))
    schema = pa.schema(fields | {"team_vectors": pa.binary(), "team_angles": pa.binary(), "lows": lists, "highs": lists})
    return anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack,
        "team long, size long, team_ids array<long>, team_labels array<string>, team_vectors binary, team_angles binary, "
        "lows array<array<long>>, highs array<array<long>>",
    )


def _ranges(lists: list[list[int]], filler: int) -> np.ndarray:
    """Lists of numbers as a matrix, shorter ones filled up."""
    width = max(map(len, lists))
    return np.array([values + [filler] * (width - len(values)) for values in lists], np.int64).reshape(len(lists), width)


def score_bounds(angles: np.ndarray, lengths: np.ndarray, least: np.ndarray, most: np.ndarray, shortest: np.ndarray, longest: np.ndarray):
    """Lowest and highest score of every anchor with the vectors of every block (anchors x blocks)."""
    near, far = np.zeros((len(angles), len(least))), np.full((len(angles), len(least)), np.pi)
    for own, low, high in zip(angles.T, least.T, most.T):
        own = own[:, None]
        near = np.maximum(near, np.maximum(own - high, low - own))
        far = np.minimum(far, np.minimum(own + high, 2 * np.pi - own - low))
    highest, lowest = np.cos(np.maximum(near - ANGLE_SLACK, 0)), np.cos(np.minimum(far + ANGLE_SLACK, np.pi))
    slack = SCORE_SLACK * lengths[:, None] * longest + 1
    upper = lengths[:, None] * np.where(highest > 0, longest, shortest) * highest + slack
    return lengths[:, None] * np.where(lowest > 0, shortest, longest) * lowest - slack, upper


def _open(batches: Iterator[pa.RecordBatch], same_label: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of an anchor group and a block whose score bounds overlap the scores that an anchor looks for."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            count, blocks = len(row["team_ids"]), [b for b in row["blocks"] if b["size"] == row["size"]]
            if not blocks:
                continue
            vectors = _matrix([row["team_vectors"]], np.int32, row["size"] * count).reshape(count, -1)
            angles = np.frombuffer(row["team_angles"], np.float64).reshape(count, -1)
            lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
            least, most = (_matrix([b[c] for b in blocks], np.float64, angles.shape[1]) for c in ("least", "most"))
            shortest, longest = (np.array([b[c] for b in blocks]) for c in ("shortest", "longest"))
            lower, upper = score_bounds(angles, lengths, least, most, shortest, longest)
            wanted = np.zeros(lower.shape, bool)
            for low, high in zip(_ranges(row["lows"], 1).T, _ranges(row["highs"], 0).T):
                wanted |= (low <= high)[:, None] & (upper >= low[:, None]) & (lower <= high[:, None])
            alike = np.array(row["team_labels"], object)[:, None] == np.array([b["label"] for b in blocks], object)
            found = np.flatnonzero((wanted & (alike == same_label)).any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array([row["team"]] * len(found), pa.int64()), pa.array([blocks[b]["block"] for b in found], pa.int64())], ["team", "block"])


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``keep`` highest scores of every row, ties by smaller id; ``_NONE`` is no score."""
    cut = np.partition(scores, -keep, axis=1)[:, -keep] if scores.shape[1] > keep else np.full(len(scores), _NONE)
    rows, columns = np.nonzero((scores >= cut[:, None]) & (scores > _NONE))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    rank = np.arange(len(rows)) - np.repeat(first, np.diff(first, append=len(rows)))
    return rows[rank < keep], columns[rank < keep]


def _search(anchors: DataFrame, blocks: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best vectors in each range of scores: rows (anchor_id, place, rank, vec_id, score).

    ``place`` counts an anchor's ranges from 0.  Vectors have the anchor's label, or another one.
    """
    teams = stored(_anchor_groups(anchors), "anchor-groups")
    pages = max(1, -(-blocks.count() // PAGE_BLOCKS))
    bounds = F.struct("block", "size", "label", "least", "most", "shortest", "longest")
    paged = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(bounds).alias("blocks"))
    numbered = teams.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).withColumn("page", F.col("page").cast("long"))
    opened = stored(numbered.join(paged, "page").mapInArrow(lambda batches: _open(batches, same_label), "team long, block long"), "opened-blocks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, own = np.frombuffer(row["ids"], np.int64), np.array(row["team_ids"], np.int64)
                alike = np.array([label == row["label"] for label in row["team_labels"]]) == same_label
                vectors = _matrix([row["vectors"]], np.int32, row["size"] * len(ids)).reshape(len(ids), -1)
                team = _matrix([row["team_vectors"]], np.int32, row["size"] * len(own)).reshape(len(own), -1)[alike]
                own, scores = own[alike], _scores(team, vectors)
                for place, (low, high) in enumerate(zip(_ranges(row["lows"], 1)[alike].T, _ranges(row["highs"], 0)[alike].T)):
                    fits = (scores >= low[:, None]) & (scores <= high[:, None]) & (own[:, None] != ids)
                    rows, columns = _best(np.where(fits, scores, _NONE), ids, keep)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[rows]), pa.array(np.full(len(rows), place)), pa.array(ids[columns]), pa.array(scores[rows, columns])],
                        ["anchor_id", "place", "vec_id", "score"],
                    )

    found = opened.join(teams.drop("size"), "team").join(blocks, "block").mapInArrow(score, "anchor_id long, place long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
    scale: int = SCALE,
    seed: int = 5,
) -> DataFrame:
    """Vectors of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has columns vec_id, label and embedding; ``is_anchor`` picks the anchors by them.  Components are
    multiplied by ``scale`` and rounded down, and scores are inner products of the integers; ties go to the smaller vec_id.
    An anchor's positives are the ``positives`` best other vectors of its label.  Rows (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score): for each positive the ``negatives`` best vectors of other labels that
    score from ``lowest_percent`` to ``highest_percent`` per cent of it.

    Rows take no part when vec_id, label, the vector or a component is NULL, when a component is not finite, or when the
    integers' squares add up to 2**55 or more.  Only vectors of equal size are compared.  Of rows that share a vec_id one counts.
    """
    row = F.struct(F.col("label").cast("string").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    described = stored(_described(single, _references(usable, scale, REFERENCES, seed), scale), "vector-angles")
    blocks = stored(_blocks(described), "vector-blocks")
    anchors = described.where("anchor").select("vec_id", "label", "size", "vector", "angles", "nearest", "angle")

    highest = F.array(F.lit(np.iinfo(np.int64).max))
    own = anchors.join(_anchors(blocks, positives), "vec_id").withColumns({"lows": F.array("floor"), "highs": highest}).drop("floor")
    best = _search(own, blocks, positives, same_label=True)
    best = stored(best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    # A percentage of the score, rounded up for the lower end and down for the upper one.
    low = lambda p: F.ceil((p["positive_score"] * lowest_percent).cast("decimal(38,0)") / 100).cast("long")
    high = lambda p: F.floor((p["positive_score"] * highest_percent).cast("decimal(38,0)") / 100).cast("long")
    wanted = anchors.join(ranges, "vec_id").withColumns({"lows": F.transform("p", low), "highs": F.transform("p", high)}).drop("p")
    found = _search(wanted, blocks, negatives, same_label=False)
    return found.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
