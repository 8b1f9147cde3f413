"""Connector logic that needs no database: settings from the environment and range predicates."""

import uuid

import pytest

from ballotspark.sources import jdbc


def test_settings_come_from_the_environment():
    # Made-up credentials for the test.
    env = {jdbc.ENV_URL: "jdbc:postgresql://db.example/elections", jdbc.ENV_USER: "reader",
           jdbc.ENV_PASSWORD: "not-a-real-password"}
    url, props = jdbc.connection_properties(env)
    assert url.endswith("/elections") and props == {"user": "reader", "password": "not-a-real-password"}
    with pytest.raises(RuntimeError):
        jdbc.connection_properties({})


def test_ranges_cover_each_value_once():
    cuts = jdbc.uuid_cuts(16)
    assert cuts[0] == "10000000-0000-0000-0000-000000000000" and all(str(uuid.UUID(c)) == c for c in jdbc.uuid_cuts(1000))
    preds = jdbc.range_predicates("vote_id", cuts)
    assert len(preds) == 17
    values = ["0abc", "1", "9zz", "a", "f0", "ffff", "", "UNKNOWN", " padded", "zz", None]

    def holds(pred, v):
        if pred.endswith("IS NULL"):
            return v is None
        if v is None:
            return False
        ok = True
        for part in pred.split(" AND "):
            op_value = part.split(" ", 2)
            op, bound = op_value[1], op_value[2].strip("'")
            ok &= (v < bound) if op == "<" else (v >= bound)
        return ok

    for v in values:
        assert sum(holds(p, v) for p in preds) == 1, v
