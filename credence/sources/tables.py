"""Read the service's tables with their fixed schemas, and write versioned tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from credence import schemas
from credence.session import list_dirs, path_exists, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Scan one table with its fixed schema; unused nested fields are pruned by Spark."""
    reader = spark.read.format(fmt).schema(schemas.TABLES[name]).options(**(options or {}))
    return reader.load(table_path(tables_dir, name) if fmt == "parquet" else tables_dir)


def new_version() -> str:
    """A new, unique, time-ordered version label."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder below ``root`` and return its path.

    A version is complete once Spark's committer has written ``_SUCCESS``; readers
    only ever see complete versions, so replacing a table is atomic and old
    versions stay readable until someone removes them.
    """
    path = f"{root}/v={version or new_version()}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest complete version below ``root``, or None.

    A version is complete when ``marker`` (a path inside it, written last)
    exists.
    """
    for name in reversed(list_dirs(spark, root)):
        path = f"{root}/{name}"
        if name.startswith("v=") and path_exists(spark, f"{path}/{marker}"):
            return path
    return None
