"""Tables that grow by adding files: a log says which data folders belong to a table.

An append writes its own rows to a new folder and then adds one entry to the log.  The entry is one
small file whose name is its number, and a number can be taken only once.  Readers see the rows of
an append either all or not at all, and no row that was there before is copied.

The store behind the folder must refuse to create a file that exists, as HDFS and local file
systems do.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from credence.session import hadoop_fs

LOG = "_log"


def _files(spark: SparkSession, root: str, ending: str) -> list:
    fs, path = hadoop_fs(spark, f"{root}/{LOG}")
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((f for f in found if f.getName().endswith(ending)), key=lambda f: f.getName())


def entries(spark: SparkSession, root: str) -> list[dict]:
    """All entries of the log below ``root`` in order, one small dict each; the first with a token counts."""
    fs, _ = hadoop_fs(spark, root)
    found: dict[str, dict] = {}
    for file in _files(spark, root, ".json"):
        stream = fs.open(file)
        try:
            entry = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        found.setdefault(entry["token"], entry)
    return list(found.values())


def add_entry(spark: SparkSession, root: str, entry: dict) -> None:
    """Add ``entry``, which has a ``token``, to the end of the log.

    A number is claimed by creating a file, which fails if another writer has it; a writer that stops after that leaves a
    gap and nothing else.  The entry is written beside the log and renamed, so nobody reads half of it.
    """
    fs, folder = hadoop_fs(spark, f"{root}/{LOG}")
    fs.mkdirs(folder)
    path = lambda name: hadoop_fs(spark, f"{root}/{LOG}/{name}")[1]
    while True:
        taken = _files(spark, root, ".claim")
        number = int(taken[-1].getName().split(".")[0]) + 1 if taken else 0
        try:
            fs.create(path(f"{number:012d}.claim"), False).close()
            break
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName():
                raise
    draft = path(f"{number:012d}.draft")
    stream = fs.create(draft, False)
    stream.write(json.dumps(entry).encode())
    stream.close()
    if not fs.rename(draft, path(f"{number:012d}.json")):
        raise OSError(f"couldn't add entry {number} to the log of {root}")


class AppendedTable:
    """A table made of the data folders that its log names."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def add(self, path: str, token: str | None = None) -> bool:
        """Make the Parquet files in ``path`` part of the table, where they lie.

        False if an earlier addition had the same ``token``.  A job that may run again names its input there, so a second
        run adds nothing.
        """
        token = token or uuid.uuid4().hex
        if token not in self.tokens():
            add_entry(self.spark, self.root, {"path": path, "token": token})
        return path in self.paths()

    def append(self, rows: DataFrame, token: str | None = None) -> bool:
        """Write ``rows`` to a folder of their own and add it, unless an addition with this ``token`` was made before."""
        if token in self.tokens():
            return False
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(path)
        return self.add(path, token)

    def tokens(self) -> set[str]:
        return {e["token"] for e in entries(self.spark, self.root)}

    def paths(self) -> list[str]:
        return [e["path"] for e in entries(self.spark, self.root)]

    def read(self) -> DataFrame:
        """All rows that have been added."""
        paths = self.paths()
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
