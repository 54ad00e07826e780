"""Session-level helpers: the shared work folder, saved intermediate tables, table paths."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and stream checkpoints below it, so
    they survive the loss of an executor.  Only a local session without the
    setting gets a fresh temporary folder of its own (as tests do); a cluster
    session without it is an error, because a machine-local folder would not be
    visible to other nodes.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="credence-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from the written copy.

    Cuts the lineage, so later stages (and retries after losing an executor)
    read the saved rows instead of recomputing them; readers load only the
    columns they use, and Spark knows the size of the copy in bytes when it
    chooses a join.  The copy goes when the Python process ends.
    """
    spark = df.sparkSession
    path = new_path(spark, "scratch")
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete one scratch copy that ``materialize`` wrote, if the session still runs."""
    if spark.sparkContext._jsc is not None:
        fs, jpath = hadoop_fs(spark, path)
        fs.delete(jpath, True)


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder below the workspace for one job's output."""
    return f"{workspace(spark)}/{kind}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def sized(df: DataFrame) -> DataFrame:
    """``df``, saved so that Spark knows its size in bytes when it chooses how to join it.

    Without that, Spark can only guess the size of an aggregated or joined side.  A
    side below ``spark.sql.autoBroadcastJoinThreshold`` is broadcast; a larger one is
    left to a shuffle join, where adaptive execution can still split hot keys.
    """
    return materialize(df)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())
