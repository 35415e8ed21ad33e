"""Land-use models that predict a sensor's long-term PM2.5 level from its geographic context alone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ambit.functions.sparse import model_vector
from ambit.functions.sql import aggregate, clamp, derive_columns, double
from ambit.models.evaluation import evaluate_against_baseline, report_summary
from ambit.operators.medians import exact_median
from ambit.plans.readings import sensor_levels
from ambit.plans.vectors import Dictionary, sensor_vectors
from ambit.session import run_concurrently
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import union_all

REGRESSION_FOLDS = 5
CLASSIFIER_FOLDS = 3
# Classifier folds are assigned by spatial block in a checkerboard pattern, to limit data leakage
# between neighbouring sensors.
BLOCKS_PER_DEGREE = 64
RIDGE_PENALTY = 0.1
LOGISTIC_PENALTY = 0.3


def with_predictors(vectors: DataFrame) -> DataFrame:
    """Replace `features` with their square roots, `predictors`, to reduce the skew of counts and areas."""
    # Pad with a trailing zero so the vector is not empty when the map has no features.
    sqrt_features = model_vector(
        vectors, "if(value < 0.001D, 0D, sqrt(value))", padding=1
    )
    return vectors.withColumn("predictors", sqrt_features).drop("features")


@dataclass(frozen=True)
class ContextRegression:
    """Ridge regression of `label` on `predictors`, with predictions clamped to the training label range."""

    model: LinearRegressionModel | None
    lowest: float | None
    highest: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> ContextRegression:
        min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
        if min_label == max_label:
            return cls(None, min_label, max_label)
        return cls(
            LinearRegression(featuresCol="predictors", regParam=RIDGE_PENALTY).fit(
                train_df
            ),
            min_label,
            max_label,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted label as `estimate`, which is null if the training set was empty."""
        if self.model is None:
            return df.withColumn("estimate", lit(self.lowest).cast("double"))
        estimate = clamp("prediction", double(self.lowest), double(self.highest))
        return derive_columns(self.model.transform(df), estimate=estimate).drop(
            "prediction"
        )

    def as_table(self, dictionary: Dictionary) -> DataFrame:
        """Return the coefficient of each square-root-transformed feature, with the intercept and label range."""
        weights = (
            self.model.coefficients.toArray()[:-1]
            if self.model
            else np.zeros(len(dictionary))
        )
        intercept = self.model.intercept if self.model else self.lowest
        constants = {
            "intercept": intercept,
            "lowest": self.lowest,
            "highest": self.highest,
        }
        weights_df = dictionary.frame(weight=weights)
        return weights_df.withColumns(
            {name: lit(value).cast("double") for name, value in constants.items()}
        )


def load_sensor_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dictionary]:
    """Return the reporting sensors with their `level` and sparse `features`, and the feature dictionary."""
    (vectors, dictionary), levels = run_concurrently(
        spark,
        partial(sensor_vectors, spark, data_dir, sparse=True),
        partial(sensor_levels, spark, data_dir),
    )
    return levels.join(vectors.select("sensor_id", "features"), "sensor_id"), dictionary


def land_use_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions of each sensor's level, regressing log(1 + level) on its context features.

    Stores each fold's error as `fold_errors`, and a model trained on all sensors as `land_use_model`.
    """
    store = Store(spark, out_dir)
    levels, dictionary = load_sensor_features(spark, data_dir)
    fold_expr = f"int(pmod(sensor_id, {REGRESSION_FOLDS}))"
    examples = materialize(
        derive_columns(with_predictors(levels), label="log1p(level)", fold=fold_expr)
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = examples.filter(f"fold != {fold}")
        predicted = ContextRegression.fit(train_df).predict(
            examples.filter(f"fold = {fold}")
        )
        return predicted.withColumn(
            "baseline", lit(train_df.selectExpr("avg(level)").first()[0]).cast("double")
        )

    def fit_and_save_model() -> None:
        store.replace(
            "land_use_model", ContextRegression.fit(examples).as_table(dictionary)
        )

    _, *fold_predictions = run_concurrently(
        spark,
        fit_and_save_model,
        *(partial(predict_fold, fold) for fold in range(REGRESSION_FOLDS)),
    )
    predictions = union_all(fold_predictions).selectExpr(
        "sensor_id",
        "fold",
        "level AS observed_pm25",
        "expm1(estimate) AS predicted_pm25",
        "baseline",
    )
    report_summary(
        store, "fold_errors", evaluate_against_baseline(predictions, "baseline", "fold")
    )
    return predictions.drop("baseline")


def high_pm25_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each site is above the median level, using spatial block cross-validation.

    Each fold's accuracy is stored as `fold_accuracy`.
    """
    levels, _ = load_sensor_features(spark, data_dir)
    fold_expr = f"int(pmod(floor({BLOCKS_PER_DEGREE} * lon) + floor({BLOCKS_PER_DEGREE} * lat), {CLASSIFIER_FOLDS}))"
    examples = materialize(derive_columns(with_predictors(levels), fold=fold_expr))
    median = double(exact_median(examples, "level") or 0)
    examples = derive_columns(
        examples, is_high=f"level - {median} > 1e-6D", label="double(is_high)"
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = examples.filter(f"fold != {fold}")
        test_df = examples.filter(f"fold = {fold}")
        positive_rate = train_df.selectExpr("avg(label)").first()[0]
        if positive_rate in (None, 0, 1):
            return derive_columns(
                test_df, chance=double(0.5 if positive_rate is None else positive_rate)
            )
        model = LogisticRegression(
            featuresCol="predictors", regParam=LOGISTIC_PENALTY, tol=1e-4
        ).fit(train_df)
        return model.transform(test_df).select(
            *test_df.columns, vector_to_array("probability")[1].alias("chance")
        )

    predictions = union_all(
        run_concurrently(
            spark, *(partial(predict_fold, fold) for fold in range(CLASSIFIER_FOLDS))
        )
    )
    predictions = predictions.selectExpr(
        "sensor_id",
        "fold",
        "is_high",
        "chance AS probability",
        "chance > 0.5D AS predicted_high",
    )
    accuracy = aggregate(
        predictions,
        ["fold"],
        n_sensors="count(*)",
        accuracy="avg(double(predicted_high = is_high))",
    )
    report_summary(Store(spark, out_dir), "fold_accuracy", accuracy)
    return predictions
