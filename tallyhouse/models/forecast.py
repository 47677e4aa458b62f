"""Forecast the latest month of each score series from its history to help detect anomalous submissions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.scores import SERIES_KEYS, get_latest_scores
from tallyhouse.scratch import materialize_and_measure

_LOOKBACK_MONTHS = 12
_N_LAGS = 6


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.floor((size - 1) / 2).cast("int"))
        + F.get(ordered, F.floor(size / 2).cast("int"))
    ) / 2


def forecast_latest(submissions_df: DataFrame, min_months: int = 6) -> DataFrame:
    """Return the latest ``date`` and its ``actual`` and ``predicted`` scores for each series with enough history.

    The baseline is the median of the previous twelve scores. A single autoregressive model, shared by all series,
    predicts the deviation from that baseline. Deviations are clipped at three times the median absolute deviation,
    so a mistyped score distorts neither its series' forecast nor the fit. Forecast months are held out of training.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("score_month")
    monthly_df = get_latest_scores(submissions_df).select(
        *SERIES_KEYS,
        "date",
        "score",
        F.reverse(
            F.collect_list(F.col("score").cast("double")).over(
                series_window.rowsBetween(-_LOOKBACK_MONTHS, -1)
            )
        ).alias("past"),
        (
            F.lead("date").over(series_window).isNull()
            & (F.row_number().over(series_window) >= min_months)
        ).alias("held_out"),
    )
    history, baseline = F.col("past"), F.col("level")
    monthly_df = monthly_df.filter(F.size(history) > 0).withColumn(
        "level", _median(history)
    )
    monthly_df = monthly_df.withColumn(
        "reach",
        3 * _median(F.transform(history, lambda score: F.abs(score - baseline))),
    )

    def clip_deviation(score: Column) -> Column:
        return F.greatest(
            -F.col("reach"),
            F.least(F.col("reach"), F.coalesce(score - baseline, F.lit(0.0))),
        )

    lags = F.array(*(clip_deviation(F.get(history, lag)) for lag in range(_N_LAGS)))
    monthly_df = monthly_df.withColumns(
        {
            "lags": lags,
            "label": clip_deviation(F.col("score")),
            "n_past": F.size(history),
        }
    )
    is_training = ~F.col("held_out") & (F.col("n_past") >= min_months - 1)
    monthly_df, metrics = materialize_and_measure(
        monthly_df.drop("past", "reach"), examples=F.count_if(is_training)
    )

    predicted = baseline
    if metrics["examples"]:
        train_df = monthly_df.filter(is_training).select(
            array_to_vector(F.col("lags")).alias("features"), "label"
        )
        model = LinearRegression(regParam=0.01, solver="normal").fit(train_df)
        lag_terms = (
            float(weight) * F.col("lags")[lag]
            for lag, weight in enumerate(model.coefficients.toArray())
        )
        predicted = sum(lag_terms, baseline + model.intercept)
    holdout_df = monthly_df.filter("held_out")
    return holdout_df.select(
        *SERIES_KEYS,
        "date",
        F.col("score").alias("actual"),
        predicted.alias("predicted"),
    )
