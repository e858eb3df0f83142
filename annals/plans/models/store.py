"""Linear models trained with MLlib, stored in a table and scored with native column expressions.

The stored weights are readable by people and by other systems, and scoring needs no UDF.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, explode, lit, map_from_arrays, sqrt

from annals.sources.loads import TableSpec
from annals.sources.tables import Table

log = logging.getLogger(__name__)

# GLM families: binomial predicts the probability of a 0/1 label, gaussian a continuous value.
CHANCE, NUMBER = "binomial", "gaussian"

MODEL = TableSpec(
    "model",
    "family string, baseline double, intercept double, weights map<string, double>",
)
METRICS = TableSpec("metrics", "metric string, value double")

# Light L2 regularization keeps the weights finite with collinear features or few examples.
_REG_PARAM = 1e-5
_TOLERANCE = 1e-3


class StoredModel:
    """A model's weights and its latest ``metrics``, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.model = Table(spark, folder, MODEL)
        self.metrics = Table(spark, folder, METRICS)

    def train(
        self, examples: DataFrame, features: Sequence[str], label: str, family: str
    ) -> None:
        """Fit and store the model and its mean-label baseline. Empty input gives zero weights."""
        examples = examples.select(*features, col(label).cast("double").alias("label"))
        baseline = examples.agg(avg("label")).first()[0]
        intercept, weights = 0.0, [0.0] * len(features)
        if baseline is not None:
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            estimator = GeneralizedLinearRegression(
                family=family, regParam=_REG_PARAM, tol=_TOLERANCE
            )
            model = estimator.fit(assembler.transform(examples))
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        model_df = self._one_row().select(
            lit(family).alias("family"),
            lit(baseline).alias("baseline"),
            lit(intercept).alias("intercept"),
            map_from_arrays(lit(list(features)), lit(weights)).alias("weights"),
        )
        self.model.replace(model_df)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the stored model's ``prediction`` and its constant ``baseline`` for comparison."""
        params = self.model.read().first()
        terms = (
            col(feature) * weight for feature, weight in sorted(params.weights.items())
        )
        linear_predictor = sum(terms, lit(params.intercept))
        prediction = (
            1 / (1 + exp(-linear_predictor))
            if params.family == CHANCE
            else linear_predictor
        )
        return examples.withColumns(
            {"prediction": prediction, "baseline": lit(params.baseline)}
        )

    def report_errors(self, predictions: DataFrame, label: str) -> None:
        """Report the MSE and RMSE of the prediction and the baseline on the output of ``score``."""
        error_metrics = []
        for column in ("prediction", "baseline"):
            mse = avg((col(column) - col(label).cast("double")) ** 2)
            error_metrics += [
                mse.alias(f"{column}_mse"),
                sqrt(mse).alias(f"{column}_rmse"),
            ]
        self.report(**predictions.agg(*error_metrics).first().asDict())

    def report(self, **metrics: float | None) -> None:
        """Log and store the model's evaluation metrics."""
        log.info("%s: %s", self.model.path, metrics)
        metric_map = map_from_arrays(lit(list(metrics)), lit(list(metrics.values())))
        self.metrics.replace(
            self._one_row().select(explode(metric_map).alias("metric", "value"))
        )

    def _one_row(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1)
