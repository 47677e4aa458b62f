from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from statistics import fmean

import pytest

from tallyhouse.models.flags import FlagModel
from tallyhouse.queries.models import forecast_scores, learn_discount_flag
from tallyhouse.queries.scheduled import scheduled_model_job
from tallyhouse.queries.scores_sql import SCORES
from tallyhouse.queries.shared_sql import day, number
from tests.support import (
    assert_same_rows,
    run_duckdb,
    get_sample_data_path,
    table_rows,
    write_dataset,
)

LABELLED_LINES = f"""
SELECT order_id, barcode, {number("quantity")} AS units, {number("price")} AS unit_price,
       {number("copon_discount_amount")} = 0 AS label, {day("pay_date")} >= DATE '2016-02-01' AS is_later
FROM order_lines WHERE units + unit_price IS NOT NULL AND label IS NOT NULL AND is_later IS NOT NULL
"""

LATEST_MONTHS = f"""
WITH {SCORES}
SELECT bottler, channel, kpi, max(date), arg_max(score, date), list(score ORDER BY date DESC)[2]
FROM standing GROUP BY ALL HAVING count(*) >= 6
"""


def log_loss(labels, probabilities) -> float:
    return fmean(
        -math.log(p if label else 1 - p) for label, p in zip(labels, probabilities)
    )


def test_coupon_model_beats_base_rate_on_holdout_set(spark):
    data_dir = get_sample_data_path("sf0.01")
    rows, (_, lines) = learn_discount_flag(spark, data_dir).collect(), run_duckdb(
        LABELLED_LINES, data_dir
    )
    assert_same_rows([row[:5] for row in rows], [line[:5] for line in lines if line[5]])
    labels = [row.is_copon_discount for row in rows]
    base_rate = fmean(line[4] for line in lines if not line[5])
    assert log_loss(labels, [row.probability for row in rows]) < 0.95 * log_loss(
        labels, [base_rate] * len(rows)
    )


def test_model_job_reports_calibrated_probabilities(spark):
    bands = scheduled_model_job(spark, get_sample_data_path("sf0.01")).collect()
    assert sum(band.n_rows * band.log_loss for band in bands) < 0.95 * sum(
        b.n_rows * b.base_log_loss for b in bands
    )
    assert all(
        abs(band.predicted_rate - band.observed_rate) < 0.1
        for band in bands
        if band.n_rows >= 200
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_models_handle_minimal_or_empty_training_data(spark, datasets, dataset):
    rows = learn_discount_flag(spark, datasets[dataset]).collect()
    assert len(rows) == sum(
        line[5] for line in run_duckdb(LABELLED_LINES, datasets[dataset])[1]
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(
        math.isfinite(band.log_loss)
        for band in scheduled_model_job(spark, datasets[dataset]).collect()
    )
    assert all(
        math.isfinite(row.predicted)
        for row in forecast_scores(spark, datasets[dataset]).collect()
    )


def test_model_round_trips_and_handles_unseen_keys(spark, tmp_path):
    train_df = spark.range(400).selectExpr(
        "string(id % 2) AS k", "id % 7 AS x", "id % 2 = 0 OR id % 11 = 0 AS y"
    )
    model = FlagModel.train(train_df, "y", ["x"], "k", str(tmp_path))
    test_df = spark.sql("VALUES ('0', 1), ('1', 1), ('unseen', 1), (NULL, 1) AS (k, x)")
    assert_same_rows(
        FlagModel.load(spark, str(tmp_path)).predict(test_df), model.predict(test_df)
    )
    predicted = {row.k: row.probability for row in model.predict(test_df).collect()}
    assert predicted["1"] < predicted["unseen"] == predicted[None] < predicted["0"]


def test_forecasts_beat_naive_baseline_without_target_leakage(spark, tmp_path):
    data_dir = get_sample_data_path("sf0.01")
    rows, (_, latest) = forecast_scores(spark, data_dir).collect(), run_duckdb(
        LATEST_MONTHS, data_dir
    )
    assert_same_rows([row[:5] for row in rows], [series[:5] for series in latest])
    naive_mae = fmean(abs(actual - previous) for *_, actual, previous in latest)
    assert (
        fmean(abs(float(row.actual) - row.predicted) for row in rows) < 0.95 * naive_mae
    )

    holdout_keys = {series[:4] for series in latest}
    perturbed_rows = [
        (
            (*row[:6], Decimal(999))
            if (*row[2:5], f"{row[5]:%Y-%m}") in holdout_keys
            else row
        )
        for row in table_rows(data_dir, "kpi_scores")
    ]
    rerun_df = forecast_scores(
        spark, write_dataset(tmp_path, kpi_scores=perturbed_rows)
    )
    assert_same_rows(
        rerun_df.drop("actual"), [(*row[:4], row.predicted) for row in rows]
    )


def test_forecast_fits_single_short_series(spark, tmp_path):
    scores = [
        (1, datetime(2017, 1, 1), "B", "C", "K", date(2016, m, 1), Decimal(10 * m))
        for m in range(1, 13)
    ]
    (forecast,) = forecast_scores(
        spark, write_dataset(tmp_path, kpi_scores=scores)
    ).collect()
    assert forecast.predicted == pytest.approx(120, abs=5)
