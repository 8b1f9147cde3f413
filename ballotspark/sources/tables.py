"""Reading source tables with their declared schemas, and writing sinks.

Sources live as ``<folder>/<name>.parquet`` (a file or a directory of parts).
Sinks are Parquet directories.  Scratch and sink space for jobs that have no
explicit output path comes from the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never from a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballotspark.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    When only the ``spark.checkpoint.dir`` setting is present, it is applied to
    the SparkContext so that ``checkpoint()`` writes there too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for sinks and checkpoints"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    pieces = [shared_folder(spark), "ballotspark", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by=None) -> None:
    """Write ``df`` as Parquet; ``append`` adds rows, ``overwrite`` replaces the table."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back."""
    path = scratch_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def register_sources(spark: SparkSession, folder: str, names=tuple(schemas.SOURCES)) -> None:
    """Register each source table of ``folder`` as a temporary view of the same name,
    typed by its declared schema, so jobs can be written in Spark SQL."""
    for name in names:
        read_source(spark, folder, name).createOrReplaceTempView(name)
