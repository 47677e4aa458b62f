"""Classification on order features and forecasting on score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.flags import FlagModel
from tallyhouse.models.forecast import forecast_latest
from tallyhouse.operators.derive import DeriveSpec, Field, derive_columns
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import Warehouse

_LABELLED_LINES_SPEC = DeriveSpec(
    [
        Field("pay_date", "date"),
        Field("order_id", "string"),
        Field("barcode", "string"),
        Field("quantity"),
        Field("price"),
        Field("copon_discount_amount", scratch=True),
    ],
    [("is_copon_discount", "copon_discount_amount = 0")],
)


def _derive_labelled_lines(orders: DataFrame) -> DataFrame:
    return derive_columns(orders, _LABELLED_LINES_SPEC).dropna(
        subset=["pay_date", "quantity", "price", "is_copon_discount"]
    )


def learn_discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on order lines before February 2016 and predict the probability that each later line has no coupon."""
    # Valid dates sort lexicographically, and comparing strings lets predicate pushdown skip dates outside each split.
    orders = read_table(spark, data_dir, "order_lines")
    is_train = F.col("pay_date") < "2016-02-01"
    train_df = _derive_labelled_lines(orders.filter(is_train))
    test_df = _derive_labelled_lines(orders.filter(~is_train))
    model_dir = Warehouse.scratch(spark).folder("models.coupon_flag")
    model = FlagModel.train(
        train_df, "is_copon_discount", ["quantity", "price"], "barcode", model_dir
    )
    return model.predict(test_df.drop("pay_date"))


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest score of each series from its history and return it alongside the actual score."""
    return forecast_latest(read_table(spark, data_dir, "kpi_scores"))
