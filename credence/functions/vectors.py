"""Read MLlib vectors as plain SQL values without leaving the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The SQL form MLlib stores a vector in: type 0 is sparse, 1 dense.
VECTOR_SQL = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def vector_entries(vector: Column) -> Column:
    """Non-zero entries of a vector as array<struct<index:int, value:double>>.

    The vector's stored form is read through its JSON text, which keeps sparse
    vectors sparse: no dense array of the full width is built per row.
    """
    v = F.from_json(F.to_json(F.struct(vector.alias("v"))), VECTOR_SQL)["v"]
    sparse = F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))
    dense = F.transform(v["values"], lambda x, i: F.struct(i.alias("index"), x.alias("value")))
    entries = F.when(v["type"] == 0, sparse).otherwise(dense)
    return F.filter(entries, lambda e: e["value"] != 0)
