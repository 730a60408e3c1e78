"""Detectors fitted on earlier prices: same definitions as a full fit, and scores that stay."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from navsentry import jobs, schemas
from navsentry.operators import fitted, outliers, scoring
from navsentry.plans.store import TableStore

PARAMS = scoring.DetectorParams()


def fund_rows(n: int, fund_id: int = 7, seed: int = 1) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    rows = pd.DataFrame(rng.normal(size=(n, 4)), columns=scoring.DETECTOR_FEATURES)
    rows.insert(0, "price_date", pd.date_range("2024-01-01", periods=n).date)
    rows.insert(0, "fund_id", fund_id)
    return rows.assign(cssf_threshold=0.5)


def test_training_rows_get_the_scores_of_a_full_fit():
    rows = fund_rows(300)
    x = rows[scoring.DETECTOR_FEATURES].to_numpy()
    standard = (x - x.mean(axis=0)) / x.std(axis=0)
    scored = fitted.score_fund(rows, fitted.fit_fund(rows, PARAMS), PARAMS)
    assert np.allclose(scored.raw_if, outliers.isolation_forest_scores(standard, key=7))
    assert np.allclose(scored.z_score, (x[:, 0] - x[:, 0].mean()) / x[:, 0].std(ddof=1))
    assert scored.iso_flag.sum() == 9


def test_density_of_new_points_matches_a_plain_loop():
    rng = np.random.default_rng(4)
    train, new = rng.normal(size=(40, 4)), rng.normal(size=(9, 4))
    density, _ = outliers.fit_density(train, 5)

    def near(p, others):
        return sorted((np.sqrt(((p - o) ** 2).sum()), i) for i, o in others)[:5]

    points = list(enumerate(train))
    own = [near(p, [q for q in points if q[0] != i]) for i, p in points]

    def lrd(found):
        return 1 / (np.mean([max(own[i][-1][0], d) for d, i in found]) + 1e-10)

    for p, score in zip(new, outliers.density_scores(density, new, 5)):
        found = near(p, points)
        assert score == pytest.approx(np.mean([lrd(own[i]) for _, i in found]) / lrd(found))


def test_thin_and_constant_histories():
    new = fund_rows(3, seed=2)
    for model in (None, fitted.fit_fund(fund_rows(1), PARAMS)):
        scored = fitted.score_fund(new, model, PARAMS)
        assert scored[["z_score", "raw_if", "raw_lof"]].isna().all(axis=None) and not scored[["iso_flag", "lof_flag"]].any(axis=None)
    constant = fund_rows(5).assign(daily_return=0.1, drawdown=0.3)
    scored = fitted.score_fund(new, fitted.fit_fund(constant, PARAMS), PARAMS)
    assert (scored.z_score == 0).all() and scored.raw_lof.notna().all()


def test_stored_models_score_in_a_later_session_and_ignore_later_prices(spark):
    history = pd.concat([fund_rows(120, 1), fund_rows(90, 2, 5), fund_rows(1, 3)])
    rows = spark.createDataFrame(history)
    split = F.lit("2024-02-29").cast("date")
    store = TableStore(spark, "fitted_detectors_test")
    store.create("detector_models", schemas.DETECTOR_MODELS)
    store.replace("detector_models", fitted.fit_detectors(rows.filter(F.col("price_date") <= split)))
    first = fitted.score_new_rows(rows.filter((F.col("price_date") > split) & (F.col("price_date") < "2024-03-15")), store.read("detector_models"))
    spark.sql(f"DROP TABLE {store.name('detector_models')}")  # a new session's catalog does not have the table yet

    later = TableStore(spark, "fitted_detectors_test")
    later.create("detector_models", schemas.DETECTOR_MODELS)
    scored = fitted.score_new_rows(rows.filter(F.col("price_date") > split), later.read("detector_models"))
    early = {(r.fund_id, r.price_date): r for r in first.collect()}
    again = {(r.fund_id, r.price_date): r for r in scored.collect()}
    assert len(early) == 28 and len(again) == 60 + 30 and all(again[k] == r for k, r in early.items())


def test_readers_take_few_models_into_memory_at_once(spark):
    store = TableStore(spark, "fitted_detectors_size_test")
    store.create("detector_models", schemas.DETECTOR_MODELS)
    history = spark.createDataFrame(pd.concat([fund_rows(3, f) for f in range(100)]))
    store.replace("detector_models", fitted.fit_detectors(history, scoring.DetectorParams(n_trees=2)).coalesce(1))
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in store.read("detector_models").inputFiles()]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) == 100 and max(groups) <= 32


def test_scores_do_not_depend_on_prices_after_the_split(spark, sf0001):
    scored = jobs.new_price_scoring(spark, sf0001).toPandas()
    screen = jobs.materiality_breach(spark, sf0001).filter("price_date > '2024-06-30'").toPandas()
    assert len(scored) == len(screen) and scored.is_cssf_breach.sum() == screen.is_cssf_breach.sum()
    assert scored.is_statistical_flag.eq(scored.z_score.abs().gt(3) | scored.iso_flag | scored.lof_flag).all()
