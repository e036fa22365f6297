"""Adapter for using any ``pyspark.ml`` classifier in bagging, stacking and cross-validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from kinetrace.learners.base import Classifier, ClassifierModel, best_class
from kinetrace.learners.training_set import TrainingSet


@dataclass(eq=False)
class MLlibModel(ClassifierModel):
    """Scores rows with the wrapped model's probabilities, falling back to its raw predictions."""

    wrapped: PipelineModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = dataset.drop("scores", "prediction")
        packed_df = input_df.select(
            struct("*").alias("row"), array_to_vector("features").alias("features")
        )
        scored_df = self.wrapped.transform(packed_df)
        score_col = (
            "probability" if "probability" in scored_df.columns else "rawPrediction"
        )
        scores = F.slice(vector_to_array(col(score_col)), 1, len(self.classes))
        unpacked_df = scored_df.select("row.*", scores.alias("scores"))
        return unpacked_df.withColumn("prediction", best_class(self.classes))


@dataclass(eq=False)
class MLlibClassifier(Classifier):
    """Wraps an ``estimator`` that uses MLlib's default column names."""

    estimator: Estimator

    def _fit(self, dataset: DataFrame) -> MLlibModel:
        classes = TrainingSet(dataset).classes
        label_index = array_position(lit(classes.tolist()), col("label")) - 1
        train_df = dataset.select(
            label_index.cast("double").alias("label"),
            array_to_vector("features").alias("features"),
        )
        return MLlibModel(
            classes, Pipeline(stages=[self.estimator.copy()]).fit(train_df)
        )
