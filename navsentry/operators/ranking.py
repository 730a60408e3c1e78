"""Distributed global row numbers.

``row_number()`` over a window with no partition moves every row to one task.
Here the rows are range-partitioned and sorted by the ordering, the sorted
result is checkpointed so partition membership is fixed, each partition's
row count is gathered (one row per partition, a size bounded by the
partition count, never by the data), and each row's number is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navsentry.session import checkpoint_dir


def with_row_number(df: DataFrame, order: list[Column], name: str,
                    start: int = 1) -> DataFrame:
    """``df`` with ``name`` numbering rows from ``start`` in ``order`` (ties must not occur)."""
    checkpoint_dir(df.sparkSession)
    # Materialise the input once: the range sort samples its input before
    # sorting, which would otherwise compute the input twice.
    settled = df.checkpoint(eager=True)
    ordered = settled.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.row_number().over(local) - 1 + start).cast("int"))
            .drop("_part", "_offset"))
