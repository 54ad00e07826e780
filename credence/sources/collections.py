"""Bring document collections from another store into typed tables, and account for every field.

The source can be anything that Spark reads: files of JSON documents, or a database through its
connector.  Schemas are fixed, so a field that no document has still becomes a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence import schemas
from credence.session import table_path

COLLECTIONS = ("training", "searches", "locations")
# Times keep their microseconds, and a damaged document stops the import instead of becoming an empty row.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST", "lineSep": "\n"}


def read_collection(spark: SparkSession, location: str | None, name: str, fmt: str = "json",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The documents of collection ``name``, typed by its fixed schema.

    ``location`` is the folder that holds one folder or file for each collection.  For a source
    without paths it is None, and ``options`` say where the collection is; ``{name}`` in an option stands
    for the collection's name.
    """
    given = JSON_OPTIONS if options is None and fmt == "json" else options or {}
    reader = spark.read.format(fmt).schema(schemas.TABLES[name])
    reader = reader.options(**{key: str(value).replace("{name}", name) for key, value in given.items()})
    return reader.load() if location is None else reader.load(f"{location.rstrip('/')}/{name}")


def import_collections(spark: SparkSession, location: str | None, target: str, fmt: str = "json",
                       options: dict[str, str] | None = None, names: tuple[str, ...] = COLLECTIONS) -> dict[str, DataFrame]:
    """Write each collection as a Parquet table below ``target`` and return the written tables by name.

    Rows are written as they come, repeated ones too.  An existing table is never overwritten.
    """
    tables = {}
    for name in names:
        path = table_path(target, name)
        read_collection(spark, location, name, fmt, options).write.mode("errorifexists").parquet(path)
        tables[name] = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return tables


def _as_text(field: T.StructField) -> F.Column:
    """A field's value as text that differs for different values; null for nested fields."""
    nested = isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType))
    return F.lit(None).cast("string") if nested else F.col(f"`{field.name}`").cast("string")


def field_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """How full each top-level field is: (collection, field, documents, filled, distinct_values).

    ``documents`` counts all rows, ``filled`` those where the field isn't null, and ``distinct_values`` its different values
    (null for nested fields).  Each table is read once, and equal values are merged before they are shuffled.
    """
    audits = []
    for name, table in tables.items():
        fields = table.schema.fields
        nested = [f.name for f in fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
        entries = F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f"`{f.name}`").isNotNull().alias("filled"), _as_text(f).alias("value"))
                            for f in fields])
        values = table.select(F.explode(entries).alias("entry")).select("entry.*").groupBy("field", "filled", "value").agg(F.count("*").alias("times"))
        found = values.groupBy("field").agg(F.sum("times").alias("documents"), F.sum(F.when(F.col("filled"), F.col("times")).otherwise(0)).alias("filled"),
                                            F.count("value").alias("distinct_values"))
        every = table.sparkSession.createDataFrame([(name, f.name) for f in fields], "collection string, field string")
        audits.append(every.join(found, "field", "left").select(
            "collection", "field", F.coalesce("documents", F.lit(0)).alias("documents"), F.coalesce("filled", F.lit(0)).alias("filled"),
            F.when(~F.col("field").isin(nested), F.coalesce("distinct_values", F.lit(0))).alias("distinct_values")))
    out = audits[0]
    for audit in audits[1:]:
        out = out.unionByName(audit)
    return out
