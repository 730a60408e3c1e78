"""Read the raw input tables with their declared schemas.

Declaring the schema avoids inference passes over the files and fixes the
types (for example ``timestamp_ntz``) whatever the writer used.  Reads stay
lazy, so Catalyst pushes filters and column pruning into the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from navsentry.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw inputs in one folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def fund_records(self) -> DataFrame:
        return self.table("fund_records")

    @property
    def nav_prices(self) -> DataFrame:
        return self.table("nav_prices")

    @property
    def fault_plan(self) -> DataFrame:
        return self.table("fault_plan")

    @property
    def regime_segments(self) -> DataFrame:
        return self.table("regime_segments")

    @property
    def model_responses(self) -> DataFrame:
        return self.table("model_responses")
