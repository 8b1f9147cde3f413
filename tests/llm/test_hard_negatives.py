"""Hard negatives against scoring all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotspark.llm import hard_negatives


def all_pairs(rows, positives=5, negatives=5):
    """Hard negatives of every tenth vector, from the scores of all pairs of (vec_id, label, vector) rows."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    result = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            result += [(ids[i], ids[p], rank + 1, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits[:negatives])]
    return sorted(tuple(map(int, row)) for row in result)


def found(rows, spark, schema="vec_id long, label int, embedding array<double>, score string, size int"):
    df = spark.createDataFrame([(*r, None, 1) for r in rows], schema)
    return sorted(map(tuple, hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))


def clustered(count, size, seed):
    """Vectors around a few centres, a third of them copies of one, with a label per centre that is sometimes wrong."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, size))
    which = draw.integers(0, 6, count)
    points = centres[which] + 0.4 * draw.normal(size=(count, size))
    points[: count // 3], which[: count // 3] = points[0], which[0]
    labels = np.where(draw.random(count) < 0.15, (which + 1) % 6, which)
    ids = draw.permutation(count)
    return [(int(i), int(label), [float(x) for x in p]) for i, label, p in zip(ids, labels, points)]


@pytest.mark.parametrize("size", [3, 24])
def test_hard_negatives_equal_all_pairs(spark, size, monkeypatch):
    # Small blocks, pages and groups of anchors, so that many of each are compared.
    for name, value in {"BLOCK_ROWS": 50, "ANCHOR_ROWS": 16, "PAGE_BLOCKS": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = clustered(2_000, size, size)
    expected = all_pairs(rows)
    assert expected and found(rows, spark) == expected


def test_rows_that_take_no_part(spark):
    rows = clustered(200, 4, 1)
    odd = [(1_000, None, [1.0] * 4), (1_010, 1, None), (1_020, 1, [1.0, None, 0.0, 0.0]), (1_030, 1, [float("nan")] * 4), (1_040, 1, [float("inf")] * 4)]
    odd += [(None, 1, [1.0] * 4), (1_050, 1, [1e300] * 4), (1_060, 1, []), (1_070, 2, [1.0, 2.0]), rows[0], rows[1]]
    assert found(rows + odd, spark) == all_pairs(rows)


def test_zero_negative_and_large_vectors(spark):
    rows = [(i, i % 3, [float(x) for x in v]) for i, v in enumerate([[0, 0], [1, 1], [-1, -1], [0, 0], [2e5, 1], [2e5, 1], [2e5, 0.999], [-3, 2], [0.001, 0], [1, 1], [1, 1]])]
    assert found(rows, spark) == all_pairs(rows)


def test_few_rows_and_none(spark):
    assert found([(10, 1, [1.0])], spark) == found([], spark) == []


def test_bounds_hold_every_score():
    draw = np.random.default_rng(2)
    vectors, references = (draw.normal(size=(300, 8)) * 256).astype(np.int32), np.linalg.qr(draw.normal(size=(8, 8)))[0][:5]
    angles, lengths = hard_negatives._angles(vectors, references)
    lower, upper = hard_negatives.score_bounds(angles, lengths, angles, angles, lengths, lengths)
    scores = vectors.astype(np.int64) @ vectors.T.astype(np.int64)
    assert (lower <= scores).all() and (scores <= upper).all() and (upper - lower).mean() < 2 * (lengths[:, None] * lengths).mean()
