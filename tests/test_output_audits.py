"""Audits of written tables and of files whose types are wider than declared, on rows made up for the tests."""

from ballotspark.operators import integrity
from ballotspark.plans import audits
from ballotspark.sources import schemas


def test_orphans_in_output_tables_are_found_and_nothing_else(spark):
    tables = {
        "votes": spark.createDataFrame([("v1",), ("v2",)], "vote_id string"),
        "candidates": spark.createDataFrame([(1,), (2,)], "candidate_id long"),
        "areas": spark.createDataFrame([(10,)], "area_id long"),
        "detected_anomalies": spark.createDataFrame([("v1",), ("lost",), ("lost",), (None,)], "vote_id string"),
        "analyzed_anomalies": spark.createDataFrame(
            [("v2", 1, 10), ("gone", 7, 11), (None, None, None)], "vote_id string, candidate_id long, area_id long"),
        "results": spark.createDataFrame([(2, 10), (8, 12)], "candidate_id long, area_id long"),
    }
    found = integrity.check_foreign_keys(tables, integrity.OUTPUT_REFERENCES).collect()
    assert sorted(map(tuple, found)) == [
        ("analyzed_anomalies.area_id->areas", "11", 1),
        ("analyzed_anomalies.candidate_id->candidates", "7", 1),
        ("analyzed_anomalies.vote_id->votes", "gone", 1),
        ("detected_anomalies.vote_id->votes", "lost", 2),
        ("results.area_id->areas", "12", 1),
        ("results.candidate_id->candidates", "8", 1),
    ]


def test_coordinates_wider_than_declared_are_reported(spark, tmp_path):
    for name, schema in schemas.SOURCES.items():
        rows = spark.createDataFrame([], schema)
        if name == "areas":
            rows = spark.sql("SELECT 1L AS area_id, 'north' AS name, 12345.5BD AS latitude, 2.5BD AS longitude")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = [tuple(r) for r in audits.conform_schema(spark, str(tmp_path)).collect()]
    assert found == [("areas", "latitude", "12345.5", "decimal_overflow", 1)]
