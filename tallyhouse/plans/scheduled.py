"""The three job types that a project submits to its scheduler: expression, model and dashboard jobs.

This module implements the job logic; the scheduler decides when it runs. Each job fully overwrites its output table,
so it can be rerun at any interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.flags import FlagModel
from tallyhouse.operators.derive import DeriveSpec, derive_columns
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.sales import aggregate_daily_sales
from tallyhouse.plans.payloads import DataSource
from tallyhouse.sources.tables import VersionedTable


def run_expression_job(
    records_df: DataFrame,
    source: DataSource,
    order: Sequence[str],
    output: VersionedTable,
) -> DataFrame:
    """Summarise the payload's measures (numeric driving columns) over its driving date, grouped by its target columns.

    ``records_df`` holds strings. Records are deduplicated on the non-measure columns, keeping the last by ``order``,
    then summed per date. Each measure produces ``_latest``, ``_min``, ``_max``, ``_mean`` and ``_trend``, the
    least-squares slope per day. Records without a valid date are dropped.
    """
    measures = source.driving_numbers
    date_cols = [field.name for field in source.driving if field.data_type == "date"]
    if len(date_cols) != 1 or not measures or not source.targets:
        raise ValueError(
            "an expression job needs one driving date, a driving number and a target"
        )
    (date_col,), target_cols = date_cols, [field.name for field in source.targets]

    typed_df = derive_columns(
        records_df, DeriveSpec(source.columns), keep=order
    ).filter(F.col(date_col).isNotNull())
    latest_df = last_per_key(
        typed_df,
        [field.name for field in source.columns if field.name not in measures],
        order,
    )
    daily_df = latest_df.groupBy(*target_cols, date_col).agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    def build_summary_aggs(name: str) -> list[Column]:
        statistics = {
            "latest": F.max_by(name, F.when(F.col(name).isNotNull(), F.col(date_col))),
            "min": F.min(name),
            "max": F.max(name),
            "mean": F.avg(name),
            "trend": F.regr_slope(name, F.unix_date(date_col)),
        }
        return [
            expr.alias(f"{name}_{statistic}") for statistic, expr in statistics.items()
        ]

    date_aggs = [
        F.min(date_col).alias(f"first_{date_col}"),
        F.max(date_col).alias(f"last_{date_col}"),
        F.count("*").alias("n_dates"),
    ]
    return output.publish(
        daily_df.groupBy(*target_cols).agg(
            *date_aggs,
            *(expr for name in measures for expr in build_summary_aggs(name)),
        )
    )


def run_model_job(
    features_df: DataFrame,
    source: DataSource,
    date_col: Column,
    model_folder: str,
    output: VersionedTable,
    holdout: float = 0.2,
) -> DataFrame:
    """Train and save a model of the payload's boolean target, and publish its calibration on the holdout set.

    The driving columns are the model's features: one or more numeric columns and one string key. The most recent
    ``holdout`` fraction of rows, split on whole days, is excluded from training. Rows with a null date are ignored.
    """
    keys = [field.name for field in source.driving if field.data_type == "string"]
    if (
        len(keys) != 1
        or not source.driving_numbers
        or [field.data_type for field in source.targets] != ["boolean"]
    ):
        raise ValueError(
            "a model job needs one driving text key, a driving number and one boolean target"
        )
    label = source.targets[0].name

    dated_df = features_df.withColumn("_day", F.unix_date(date_col))
    last_training_day = dated_df.agg(F.percentile("_day", 1 - holdout)).first()[0]
    is_training = F.col("_day") <= F.lit(last_training_day)
    model = FlagModel.train(
        dated_df.filter(is_training),
        label,
        source.driving_numbers,
        keys[0],
        model_folder,
    )
    return output.publish(model.calibration(dated_df.filter(~is_training), label))


def run_dashboard_job(orders_df: DataFrame, output: VersionedTable) -> DataFrame:
    """Publish the daily sales aggregates for a project's dashboard."""
    return output.publish(aggregate_daily_sales(orders_df))
