"""Dense 0-based positions in a total order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.session import materialize

SortKey = tuple[Column, bool]


def _ordered(names: list[str], ascending: list[bool]) -> list[Column]:
    return [F.asc_nulls_first(n) if up else F.desc_nulls_last(n) for n, up in zip(names, ascending)]


def global_position(df: DataFrame, keys: list[SortKey], name: str = "rank", weight: str | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based position in the order of ``keys``.

    ``keys`` are (expression, ascending) pairs and must form a total order (end
    with a unique column), so positions are deterministic.  With ``weight``,
    the position is the sum of that column over all earlier rows (a prefix sum)
    instead of their number.

    Rows are dealt into ranges of the keys and written with the number of their
    range to the shared folder, so the ranges stay as they are if an executor is
    lost.  A row's position is its place in its range plus the total of all earlier
    ranges.
    """
    w_col = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    key_names = [f"_k{i}" for i in range(len(keys))]
    order = _ordered(key_names, [up for _, up in keys])
    keyed = df.select("*", *[k.alias(a) for (k, _), a in zip(keys, key_names)], w_col.alias("_w"))
    ranged = materialize(keyed.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total"))
    # One row per range, however many rows there are.
    offsets = totals.select("_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_offset"))
    return (
        ranged.withColumn("_local", F.sum("_w").over(inside) - F.col("_w"))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset", "_w", *key_names)
    )
