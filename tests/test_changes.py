"""The change feed decides by lsn only, on a small hand-built feed."""

import datetime as dt

from ballotspark.operators import changes
from ballotspark.sources import schemas
from ballotspark.sources.tables import read_source

T0 = dt.datetime(2026, 11, 5, 10, 0)


def test_highest_lsn_wins_whatever_the_arrival(spark):
    votes = spark.createDataFrame([
        ("a", "u1", 1, 1, T0, True),
        ("a", "u1", 1, 1, T0, True),  # exact repeat collapses
        ("b", "u2", 2, 2, T0, True),
        ("c", "u3", 3, 3, T0, False),
        ("c", "u3", 3, 3, T0, True),  # two distinct rows of one id both stay
        (None, "u4", 4, 4, T0, True),  # dropped
    ], schemas.VOTES)
    feed = spark.createDataFrame([
        (7, "u", T0, "a", "u1", 1, 1, T0, False),
        (5, "u", T0, "a", "u1", 9, 1, T0, True),  # arrives later, lower lsn: loses
        (7, "u", T0, "a", "u1", 1, 1, T0, False),  # redelivered copy
        (8, "d", T0, "b", None, None, None, None, None),
        (9, "c", T0, "z", "u9", 2, 2, T0, True),
        (3, "d", T0, "q", None, None, None, None, None),  # delete of an id never seen
        (4, "u", T0, None, "u1", 1, 1, T0, True),  # NULL id ignored
    ], schemas.VOTE_CHANGES)
    got = sorted(map(tuple, changes.apply_changes(votes, feed).collect()), key=repr)
    want = sorted([
        ("a", "u1", 1, 1, T0, False),
        ("c", "u3", 3, 3, T0, False),
        ("c", "u3", 3, 3, T0, True),
        ("z", "u9", 2, 2, T0, True),
    ], key=repr)
    assert got == want
    compact = {r.vote_id: (r.lsn, r.op, r.changes) for r in changes.compact_changes(feed).collect()}
    assert compact == {"a": (7, "u", 2), "b": (8, "d", 1), "z": (9, "c", 1), "q": (3, "d", 1)}
    bad = {r.lsn: r.reason for r in changes.invalid_changes(votes, feed).collect()}
    assert bad == {3: "unknown_key", 4: "null_key"}
    early = changes.snapshot_as_of(votes, feed, T0 - dt.timedelta(seconds=1))
    assert early.count() == 4


def test_validity_flips_do_not_depend_on_range_size(spark, sf001):
    votes, feed = read_source(spark, sf001, "votes"), read_source(spark, sf001, "vote_changes")
    whole = sorted(map(tuple, changes.validity_flips(votes, feed).collect()))
    for span in (1, 3, 1000):
        assert sorted(map(tuple, changes.validity_flips(votes, feed, span=span).collect())) == whole
    assert whole
