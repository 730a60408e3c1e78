"""How well each detector would do at every possible threshold, measured on planted faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navsentry.functions.columns import round_half_even

PLACES = 4


def _share_as_anomalous(score: str, worst_first: Column) -> Column:
    """The share of the fund's known scores that are at least as anomalous, the row's own included."""
    w = Window.partitionBy("fund_id", F.col(score).isNull()).orderBy(worst_first)
    return F.when(F.col(score).isNotNull(), F.cume_dist().over(w))


def detector_calibration(scored: DataFrame) -> DataFrame:
    """Flagged and caught rows, precision and recall of each detector at each of its values.

    ``scored`` are rows of ``scoring.score`` with ``is_injected_anomaly``.  The deviation and the risk score flag from the threshold
    upwards; the models flag the share of a fund's rows up to it.  Rows are counted by value first.  Values have four decimals and
    bounded ranges, so the running sums go over some hundred thousand values at most, however many rows there are.
    """
    planted = F.coalesce("is_injected_anomaly", F.lit(False))
    values = {"z_score": F.abs("z_score"), "risk_score": F.col("risk_score"),
              "isolation_forest": _share_as_anomalous("raw_if", F.asc("raw_if")),
              "local_outlier_factor": _share_as_anomalous("raw_lof", F.desc("raw_lof"))}
    rated = scored.select(planted.alias("planted"), *[round_half_even(v, PLACES).alias(name) for name, v in values.items()])
    long = rated.unpivot("planted", list(values), "detector", "threshold")
    counted = long.groupBy("detector", "threshold").agg(F.count(F.lit(1)).alias("rows"), F.count_if("planted").alias("faults"))
    upward = F.col("detector").isin("z_score", "risk_score")
    running = Window.partitionBy("detector").orderBy(F.when(upward, -F.col("threshold")).otherwise(F.col("threshold")))
    everything = Window.partitionBy("detector")
    known = F.col("threshold").isNotNull()
    return (counted.withColumn("_faults", F.sum("faults").over(everything)).filter(known)
            .withColumns({"flagged_rows": F.sum("rows").over(running), "caught_rows": F.sum("faults").over(running)})
            .select("detector", "threshold", "flagged_rows", "caught_rows", (F.col("caught_rows") / F.col("flagged_rows")).alias("precision"),
                    F.when(F.col("_faults") > 0, F.col("caught_rows") / F.col("_faults")).alias("recall")))
