"""The eight count checks on loaded and scored tables, with their verdict."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ValidationLimits:
    """Limits of the checks; parameters, since no fixed size suits every scale."""

    funds: int = 10
    panel_rows: int = 7000
    negative_nav: int = 0
    injected_rows: int = 0
    feature_rows: int = 6000
    anomalies: int = 0
    breaches: int = 0
    rationales: int = 0


CHECKS = [("funds", "="), ("panel_rows", ">="), ("negative_nav", "="), ("injected_rows", ">"),
          ("feature_rows", ">="), ("anomalies", ">"), ("breaches", ">"), ("rationales", ">")]


def validation_report(funds: DataFrame, panel: DataFrame, anomalies: DataFrame,
                      limits: ValidationLimits = ValidationLimits()) -> DataFrame:
    """Nine rows: each check's comparison, limit, observed count and verdict, then all_checks.

    ``panel`` needs ``nav_value``, ``is_injected_anomaly`` and
    ``rolling_volatility``; ``anomalies`` needs ``is_cssf_breach`` and
    ``llm_rationale``.  One aggregate per table.
    """
    counts = [
        funds.agg(F.count(F.lit(1)).alias("funds")),
        panel.agg(F.count(F.lit(1)).alias("panel_rows"),
                  F.count_if(F.col("nav_value") < 0).alias("negative_nav"),
                  F.count_if(F.coalesce("is_injected_anomaly", F.lit(False))).alias("injected_rows"),
                  F.count_if(F.col("rolling_volatility").isNotNull()).alias("feature_rows")),
        anomalies.agg(F.count(F.lit(1)).alias("anomalies"),
                      F.count_if(F.coalesce("is_cssf_breach", F.lit(False))).alias("breaches"),
                      F.count_if(F.col("llm_rationale").isNotNull()).alias("rationales")),
    ]
    # The counts meet in one row, from which all nine follow: no table is aggregated twice.
    named = reduce(DataFrame.unionByName, [c.unpivot([], c.columns, "name", "n") for c in counts])
    observed = named.agg(F.map_from_entries(F.collect_list(F.struct("name", "n"))).alias("observed"))
    holds = {"=": Column.__eq__, ">=": Column.__ge__, ">": Column.__gt__}

    def check(name: str, comparison: str, limit: int, n: Column) -> Column:
        limit = F.lit(limit).cast("long")
        return F.struct(F.lit(name).alias("check_name"), F.lit(comparison).alias("comparison"), limit.alias("limit_value"),
                        n.cast("long").alias("observed"), holds[comparison](n, limit).alias("passed"))

    checks = F.array(*[check(name, comparison, getattr(limits, name), F.col("observed")[name]) for name, comparison in CHECKS])
    passed = F.size(F.filter("checks", lambda c: c["passed"]))
    return (observed.select(checks.alias("checks"))
            .select(F.inline(F.concat("checks", F.array(check("all_checks", "=", len(CHECKS), passed))))))
