"""Month-over-month changes, year-to-date changes and gap detection for monthly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, format_month
from tallyhouse.operators.keyed import lookup_join

# Column suffixes for the change since the previous calendar month and since December of the previous year.
MONTH_OVER_MONTH_SUFFIX = "_pp"
YEAR_TO_DATE_SUFFIX = "_lp"


def add_period_changes(
    monthly: DataFrame,
    series_keys: Sequence[str],
    month_col: str,
    value_col: str,
    missing: float | None = 0,
) -> DataFrame:
    """Add month-over-month (``<value_col>_pp``) and year-to-date (``<value_col>_lp``) changes.

    Expects one or a few rows per series and month. Comparisons use calendar periods, so gaps are not forward-filled:
    an absent month defaults to ``missing``, and None makes the change null. If the prior month has multiple rows,
    their maximum is used as the baseline.
    """
    with_prior = _add_prior_period_values(
        monthly.withColumn("_month", month_index(F.col(month_col))),
        series_keys,
        F.col(value_col),
    )
    return _subtract_prior_period_values(with_prior, value_col, missing)


def add_period_changes_with_duplicates(
    df: DataFrame,
    series_keys: Sequence[str],
    month_col: str,
    value_col: str,
    missing: float | None = 0,
) -> DataFrame:
    """Like :func:`add_period_changes`, but for any number of rows per month, using monthly maxima as baselines.

    The window runs over the monthly maxima, which are then joined back, to avoid processing all rows of a series in
    a single task.
    """
    df = df.withColumn("_month", month_index(F.col(month_col)))
    maxima = df.groupBy(*series_keys, "_month").agg(F.max(value_col).alias("_greatest"))
    prior_values = _add_prior_period_values(
        maxima, series_keys, F.col("_greatest")
    ).drop("_greatest")
    return _subtract_prior_period_values(
        lookup_join(df, prior_values, [*series_keys, "_month"]), value_col, missing
    )


def find_month_gaps(
    df: DataFrame, series_keys: Sequence[str], month_col: str
) -> DataFrame:
    """Return each gap in a series with its ``first_missing`` and ``last_missing`` months (yyyy-MM) and its length."""
    months = df.select(
        *series_keys, F.trunc(month_col, "month").alias("month")
    ).distinct()
    pairs = months.withColumn(
        "before", F.lag("month").over(Window.partitionBy(*series_keys).orderBy("month"))
    )
    return pairs.select(
        *series_keys,
        format_month(F.add_months("before", 1)).alias("first_missing"),
        format_month(F.add_months("month", -1)).alias("last_missing"),
        (month_index(F.col("month")) - month_index(F.col("before")) - 1).alias(
            "n_months"
        ),
    ).filter("n_months > 0")


def _add_prior_period_values(
    monthly: DataFrame, series_keys: Sequence[str], value: Column
) -> DataFrame:
    # The preceding twelve months contain exactly one December, the previous year's, so both windows share one sort.
    month_window = Window.partitionBy(*series_keys).orderBy("_month")
    december_value = F.when(F.col("_month") % 12 == 11, value)
    return monthly.withColumns(
        {
            MONTH_OVER_MONTH_SUFFIX: F.max(value).over(
                month_window.rangeBetween(-1, -1)
            ),
            YEAR_TO_DATE_SUFFIX: F.max(december_value).over(
                month_window.rangeBetween(-12, -1)
            ),
        }
    )


def _subtract_prior_period_values(
    df: DataFrame, value_col: str, missing: float | None
) -> DataFrame:
    fill_value = F.lit(missing).cast(df.schema[value_col].dataType)
    suffixes = (MONTH_OVER_MONTH_SUFFIX, YEAR_TO_DATE_SUFFIX)
    changes = {
        value_col + suffix: F.col(value_col) - F.coalesce(F.col(suffix), fill_value)
        for suffix in suffixes
    }
    return df.withColumns(changes).drop("_month", *suffixes)
