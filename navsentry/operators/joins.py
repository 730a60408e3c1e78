"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a dimension-like side is broadcast.  Above it the join is
# left to Spark's planner (sort-merge or shuffled hash, re-planned by AQE).
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``limit`` rows, else ``df`` unchanged.

    Every partition counts its own rows, so the check moves none of them.
    """
    return F.broadcast(df) if df.count() <= limit else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Only for tables whose row count cannot grow with the data, such as a
    business calendar, regime segments or a per-partition offset list.
    """
    return F.broadcast(df)


def fund_partitions(spark) -> int:
    """Partition count for per-fund stages: the configured shuffle partitions,
    and at least two per core so the Python model stage balances over tasks."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)


def by_fund(df: DataFrame) -> DataFrame:
    """Hash-partition rows by ``fund_id`` with an explicit partition count.

    Every later window over ``partitionBy(fund_id)`` and the grouped model
    call reuse this one exchange.  An explicit count is not coalesced by
    adaptive execution, which would otherwise merge a small, CPU-heavy stage
    into a few long tasks.
    """
    return df.repartition(fund_partitions(df.sparkSession), "fund_id")
