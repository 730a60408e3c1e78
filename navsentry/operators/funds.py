"""Fund master load: raw fund records to the fund dimension, with rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navsentry.functions.columns import (
    canonical_fund_type, class_threshold, is_missing, nan_to_null, strip,
)

FUND_COLUMNS = ["fund_id", "fund_name", "fund_type", "asset_class", "base_currency",
                "benchmark", "cssf_threshold", "initial_nav", "created_at"]

MAX_NAME_LENGTH = 100


def _cleaned(records: DataFrame) -> DataFrame:
    """Records with trimmed strings, canonical class, final threshold and reasons."""
    name = strip("fund_name")
    asset = strip("asset_class")
    ftype = canonical_fund_type("fund_type")
    own_threshold = nan_to_null("cssf_threshold")
    threshold = F.coalesce(own_threshold, class_threshold(ftype))
    reasons = F.array_compact(F.array(
        F.when(name.isNull() | (name == ""), F.lit("null_name")),
        F.when(F.char_length(name) > MAX_NAME_LENGTH, F.lit("name_too_long")),
        F.when(ftype.isNull(), F.lit("unknown_type")),
        F.when(asset.isNull() | (asset == ""), F.lit("null_asset_class")),
        F.when(threshold.isNull() | ~(threshold > 0), F.lit("bad_threshold")),
        F.when(is_missing("initial_nav"), F.lit("null_initial_nav")),
    ))
    return records.select(
        "fund_id",
        name.alias("fund_name"),
        ftype.alias("fund_type"),
        asset.alias("asset_class"),
        F.coalesce(F.col("base_currency"), F.lit("EUR")).alias("base_currency"),
        "benchmark",
        threshold.alias("cssf_threshold"),
        "initial_nav",
        "created_at",
        reasons.alias("reasons"),
    )


def fund_master_load(records: DataFrame) -> DataFrame:
    """The fund dimension: one row per fund record that passes validation.

    Names, classes and asset classes lose outer white space; the class is
    matched ignoring case and written canonically; a missing threshold takes
    the class default; a missing currency becomes EUR.  A record fails on an
    empty name, a name over 100 characters, an unknown class, an empty asset
    class, a threshold that is not above 0 or a missing opening NAV.
    """
    return _cleaned(records).filter(F.size("reasons") == 0).select(*FUND_COLUMNS)


def fund_rejections(records: DataFrame) -> DataFrame:
    """One row per rejected fund record and reason: ``fund_id``, ``reason``."""
    return (_cleaned(records)
            .select("fund_id", F.explode("reasons").alias("reason")))
