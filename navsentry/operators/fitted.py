"""Detectors fitted on a fund's earlier prices, kept as rows, and applied to later prices without refitting.

A model row holds all that scoring needs: the mean and deviation of the returns and of each feature, the trees as arrays,
the training points with their local densities, and the scores that mark the worst share.  Scores once given stay, since
no later price enters them.  One grouped call fits a fund; another takes a fund's model together with its new rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from navsentry.operators import outliers
from navsentry.operators.joins import by_fund
from navsentry.operators.scoring import DETECTOR_FEATURES, DetectorParams, with_materiality, with_statistical_flag
from navsentry.schemas import DETECTOR_MODELS

SCORES = [T.StructField("z_score", T.DoubleType()), T.StructField("raw_if", T.DoubleType()), T.StructField("raw_lof", T.DoubleType()),
          T.StructField("iso_flag", T.BooleanType()), T.StructField("lof_flag", T.BooleanType())]


def _features(rows: pd.DataFrame) -> np.ndarray:
    return rows[DETECTOR_FEATURES].to_numpy(dtype=float, na_value=np.nan)


def _centred(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Standardised features, missing values as 0; a feature without deviation becomes 0."""
    varied = deviation > 0
    return np.where(varied, (np.nan_to_num(x) - mean) / np.where(varied, deviation, 1.0), 0.0)


def fit_fund(rows: pd.DataFrame, params: DetectorParams) -> dict:
    """The model of one fund from its training rows."""
    rows = rows.sort_values("price_date", kind="stable")
    fund_id, x = int(rows["fund_id"].iloc[0]), _features(rows)
    returns = x[~np.isnan(x[:, 0]), 0]
    model = {"fund_id": fund_id, "trained_rows": len(rows), "trained_to": rows["price_date"].iloc[-1]}
    if len(returns) > 1:
        model |= {"return_mean": returns.mean(), "return_deviation": returns.std(ddof=1) if np.ptp(returns) else 0.0}
    if len(rows) > 1:
        filled = np.nan_to_num(x)
        mean, deviation = filled.mean(axis=0), np.where(np.ptp(filled, axis=0) > 0, filled.std(axis=0), 0.0)
        points = _centred(x, mean, deviation)
        forest = outliers.grow_forest(points, params.n_trees, params.seed, fund_id)
        density, factors = outliers.fit_density(points, params.n_neighbors)
        share = 100.0 * params.contamination
        model |= {"feature_means": mean, "feature_deviations": deviation, "sample_size": forest.sample, "tree_features": forest.feature,
                  "tree_values": forest.value, "tree_children": forest.child, "points": points.ravel(), "k_distances": density.k_distance,
                  "densities": density.lrd, "forest_cut": np.percentile(outliers.forest_scores(forest, points), share),
                  "density_cut": np.percentile(-factors, share)}
    return model


def score_fund(rows: pd.DataFrame, model: dict | None, params: DetectorParams) -> pd.DataFrame:
    """A fund's new rows with the scores and flags of its model; without one they are null and false."""
    x, model = _features(rows), model or {}
    nan = np.full(len(rows), np.nan)
    z, raw_if, raw_lof = nan, nan, nan
    if not pd.isna(model.get("return_deviation")):
        spread = model["return_deviation"]
        z = (x[:, 0] - model["return_mean"]) / spread if spread else np.zeros(len(rows))
    trained = (model.get("trained_rows") or 0) > 1
    if trained:
        points = _centred(x, np.asarray(model["feature_means"]), np.asarray(model["feature_deviations"]))
        forest = outliers.Forest(params.n_trees, int(model["sample_size"]), *(np.asarray(model[f"tree_{c}"]) for c in ("features", "values", "children")))
        density = outliers.Density(np.asarray(model["points"]).reshape(-1, x.shape[1]), np.asarray(model["k_distances"]), np.asarray(model["densities"]))
        raw_if, raw_lof = outliers.forest_scores(forest, points), outliers.density_scores(density, points, params.n_neighbors)
    return rows.assign(z_score=z, raw_if=raw_if, raw_lof=raw_lof, iso_flag=raw_if < model["forest_cut"] if trained else False,
                       lof_flag=-raw_lof < model["density_cut"] if trained else False)


def fit_detectors(training_rows: DataFrame, params: DetectorParams = DetectorParams()) -> DataFrame:
    """One model row for each fund of ``training_rows`` (rows of ``scoring.scoring_input``)."""
    names = DETECTOR_MODELS.fieldNames()

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        model = fit_fund(rows, params)
        return pd.DataFrame([[model.get(name) for name in names]], columns=names)

    return by_fund(training_rows.select("fund_id", "price_date", *DETECTOR_FEATURES)).groupBy("fund_id").applyInPandas(fit, DETECTOR_MODELS)


def score_new_rows(rows: DataFrame, models: DataFrame, params: DetectorParams = DetectorParams()) -> DataFrame:
    """``rows`` with the scores and flags of their fund's stored model, and whether they breach its threshold."""
    schema = T.StructType([*rows.schema.fields, *SCORES])

    def score(new: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if new.empty:
            return pd.DataFrame(columns=schema.fieldNames(), dtype=object)
        return score_fund(new, None if model.empty else model.iloc[0].to_dict(), params)

    scored = by_fund(rows).groupBy("fund_id").cogroup(by_fund(models).groupBy("fund_id")).applyInPandas(score, schema)
    return with_statistical_flag(with_materiality(scored), params.z_threshold)
