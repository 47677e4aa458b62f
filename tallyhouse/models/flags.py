"""Predict a boolean feature, such as a discount flag, from amounts and one categorical key of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import lookup_join
from tallyhouse.scratch import materialize_and_measure
from tallyhouse.sources.folders import Folder


def _build_features(amount_cols: Sequence[str]) -> list[Column]:
    """Build a log-scaled magnitude and a negative-sign indicator for each amount, treating null as zero."""
    values = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in amount_cols
    ]
    log_magnitudes = [F.log1p(F.least(F.abs(value), F.lit(1e300))) for value in values]
    return [*log_magnitudes, *((value < 0).cast("double") for value in values)]


def _log_odds(
    regression: LogisticRegressionModel, amount_cols: Sequence[str]
) -> Column:
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            regression.coefficients.toArray(), _build_features(amount_cols)
        )
    )
    return sum(terms, F.lit(regression.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class FlagModel:
    """A logistic regression on the amount columns, plus a per-key log-odds offset.

    Offsets are joined from the ``shifts`` lookup table, so even millions of keys add no regression coefficients.
    """

    amounts: Sequence[str]
    key: str
    regression: LogisticRegressionModel
    shifts: DataFrame
    base_rate: float
    """The fraction of positive labels in the training data."""

    @classmethod
    def train(
        cls,
        df: DataFrame,
        label_col: str,
        amount_cols: Sequence[str],
        key: str,
        folder: str,
        shrinkage: float = 4.0,
    ) -> FlagModel:
        """Fit a model to the labeled rows and save it in a new folder.

        Duplicate rows are aggregated into weighted examples before fitting. Each key's offset is one Newton step on
        its residuals, regularized toward zero by ``shrinkage`` so that rare keys stay close to the base regression.
        """
        label = F.col(label_col).cast("double").alias("label")
        weighted_df = (
            df.filter(F.col(label_col).isNotNull())
            .groupBy(key, *amount_cols, label)
            .agg(F.count("*").alias("weight"))
        )
        weighted_df, metrics = materialize_and_measure(
            weighted_df, rate=F.expr("try_divide(sum(label * weight), sum(weight))")
        )

        # Add one low-weight example per class so that the fit is well defined for single-class or empty input.
        prior_df = df.sparkSession.sql(
            "VALUES (0D, 0.5D), (1D, 0.5D) AS (label, weight)"
        )
        train_df = weighted_df.unionByName(prior_df, allowMissingColumns=True)
        train_df = train_df.withColumn(
            "features", array_to_vector(F.array(*_build_features(amount_cols)))
        )
        regression = LogisticRegression(
            weightCol="weight", regParam=1e-4, tol=1e-4
        ).fit(train_df)

        scored_df = weighted_df.withColumn(
            "p", _sigmoid(_log_odds(regression, amount_cols))
        ).filter(F.col(key).isNotNull())
        offset = F.expr("sum(weight * (label - p))") / (
            F.expr("sum(weight * p * (1 - p))") + shrinkage
        )
        offsets_df = scored_df.groupBy(key).agg(offset.alias("shift"))

        offsets_df.write.parquet(f"{folder}/shifts")
        regression.save(f"{folder}/regression")
        metadata = {
            "amounts": list(amount_cols),
            "key": key,
            "base_rate": 0.5 if metrics["rate"] is None else metrics["rate"],
        }
        Folder(df.sparkSession, folder).write_note("model.json", metadata)
        saved_offsets_df = df.sparkSession.read.schema(offsets_df.schema).parquet(
            f"{folder}/shifts"
        )
        return cls(regression=regression, shifts=saved_offsets_df, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FlagModel:
        """Load a model saved by :meth:`train`."""
        metadata = Folder(spark, folder).read_note("model.json")
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no complete model")
        regression = LogisticRegressionModel.load(f"{folder}/regression")
        return cls(
            regression=regression,
            shifts=spark.read.parquet(f"{folder}/shifts"),
            **metadata,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column for the positive class. Unseen and null keys get no offset."""
        log_odds = _log_odds(self.regression, self.amounts) + F.coalesce(
            "shift", F.lit(0.0)
        )
        return (
            lookup_join(df, self.shifts, [self.key])
            .withColumn("probability", _sigmoid(log_odds))
            .drop("shift")
        )

    def calibration(self, df: DataFrame, label_col: str, n_bins: int = 10) -> DataFrame:
        """Bin labeled rows by probability and compare predicted vs. observed rates and model vs. base-rate log loss."""
        label = F.col(label_col)

        def log_loss(probability: Column) -> Column:
            return F.avg(
                -F.log(
                    F.greatest(
                        F.when(label, probability).otherwise(1 - probability),
                        F.lit(1e-15),
                    )
                )
            )

        probability = F.col("probability")
        bin_start = (
            F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)) / n_bins
        ).alias("band_from")
        return (
            self.predict(df.filter(label.isNotNull()))
            .groupBy(bin_start)
            .agg(
                F.count("*").alias("n_rows"),
                F.avg(probability).alias("predicted_rate"),
                F.avg(label.cast("double")).alias("observed_rate"),
                log_loss(probability).alias("log_loss"),
                log_loss(F.lit(self.base_rate)).alias("base_log_loss"),
            )
        )
