"""Stored rolling features refreshed incrementally after late and restated prices.

A refresh recomputes the full history of only the funds whose panel rows changed and appends it as
a new version (``<path>/rows/v=<id>``).  Which version holds a fund's current features is
recorded once the version is complete, so a write stopped halfway is never read.  Rows of other funds
stay where they are.  The result equals a full recompute, because a fund's features
depend only on its own rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navsentry.operators.features import FEATURES, with_features
from navsentry.operators.joins import by_fund, small_side
from navsentry.session import checkpoint_dir

KEY = ["fund_id", "price_date"]


class FeatureTable:
    """A parquet table of rolling features at ``path``, versioned by fund."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _store(self, panel: DataFrame, funds: DataFrame, number: int) -> None:
        version = f"v{uuid.uuid4().hex}"
        (with_features(by_fund(panel)).select(*KEY, *FEATURES)
         .write.parquet(f"{self.path}/rows/v={version}"))
        (funds.select("fund_id", F.lit(version).alias("v"), F.lit(number).alias("number"))
         .write.mode("append").parquet(f"{self.path}/current"))

    def write_full(self, panel: DataFrame) -> None:
        """Store the features of a whole panel (the path must be new)."""
        self._store(panel, panel.select("fund_id").distinct(), 0)

    def read(self) -> DataFrame:
        """The current features: each fund at its latest complete version."""
        latest = (self.spark.read.parquet(f"{self.path}/current")
                  .groupBy("fund_id").agg(F.max_by("v", "number").alias("v")))
        return (self.spark.read.parquet(f"{self.path}/rows")
                .join(small_side(latest), ["fund_id", "v"], "left_semi").drop("v"))

    def refresh(self, merged_panel: DataFrame, action: str = "action") -> int:
        """Recompute funds with inserted or updated rows; returns how many funds changed.

        ``merged_panel`` is the full panel after a merge, with an ``action``
        column (``inserted``, ``updated`` or ``unchanged``) per row.
        """
        checkpoint_dir(self.spark)
        changed = (merged_panel.filter(F.col(action) != "unchanged")
                   .select("fund_id").distinct().checkpoint(eager=True))
        n_changed = changed.count()
        if n_changed:
            number = self.spark.read.parquet(f"{self.path}/current").agg(F.max("number")).first()[0]
            self._store(merged_panel.join(small_side(changed), "fund_id", "left_semi"), changed,
                        (number or 0) + 1)
        return n_changed
