"""Relational sources: write a table over JDBC in batches and read it back in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 500,
               mode: str = "append", properties: dict[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Append (or overwrite) ``df`` into ``table``, ``batch_size`` rows per insert batch."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc_sliced(spark: SparkSession, url: str, table: str, column: str, slices: int,
                     lower: int, upper: int, properties: dict[str, str] | None = None,
                     timestamp_ntz: bool = True) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on the numeric ``column``.

    ``lower`` and ``upper`` only set the slice width; rows outside them still
    land in the first or last slice, so no row is lost or read twice.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("numPartitions", slices)
              .option("lowerBound", lower).option("upperBound", upper)
              .option("preferTimestampNTZ", str(timestamp_ntz).lower()))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of an integer key (one small aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = 0 if row["lo"] is None else int(row["lo"])
    hi = lo if row["hi"] is None else int(row["hi"])
    return lo, hi


def relational_round_trip(df: DataFrame, url: str, table: str, key: str, slices: int = 4,
                          batch_size: int = 500, column_types: str | None = None,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a new relational table, then read it back in ``slices`` key ranges.

    The table must not exist yet, so the rows read back are exactly the rows written.
    """
    write_jdbc(df, url, table, batch_size=batch_size, mode="errorifexists",
               properties=properties, column_types=column_types)
    lo, hi = key_bounds(df, key)
    back = read_jdbc_sliced(df.sparkSession, url, table, key, slices, lo, hi + 1, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
