"""File stream sources with declared schemas, and helpers to run queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballotspark.sources import schemas


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of source table ``name`` under ``folder``.

    ``<folder>/<name>.parquet`` may be a directory of part files (new files
    arriving there are picked up) or a single file.
    """
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Block until a query started with ``trigger(availableNow=True)`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
