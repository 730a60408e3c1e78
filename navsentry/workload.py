"""Lazy handles on the stages of one workload, built from one input folder.

Each property is a lazy DataFrame; nothing runs until an action.  Jobs take
the stages they need, so a job that only needs the panel never plans the
detectors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from navsentry.operators import features, funds, panel, scoring
from navsentry.operators.joins import by_fund
from navsentry.sources.raw import RawTables


class Workload:
    """Stages derived from the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 params: scoring.DetectorParams = scoring.DetectorParams()):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.params = params

    @cached_property
    def funds(self) -> DataFrame:
        return funds.fund_master_load(self.raw.fund_records)

    @cached_property
    def panel(self) -> DataFrame:
        """Panel rows with their winning ``record_id``."""
        return panel.nav_panel(self.raw.nav_prices, self.funds)

    @cached_property
    def featured(self) -> DataFrame:
        return features.with_features(by_fund(self.panel))

    @cached_property
    def scoring_rows(self) -> DataFrame:
        return scoring.scoring_input(self.featured, self.funds)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score(self.scoring_rows, self.params)

    @cached_property
    def anomalies(self) -> DataFrame:
        return scoring.flagged_anomalies(self.scored)
