"""Base classes and shared utilities for classifiers.

``fit`` expects ``row_id``, an integer ``label`` and finite, fixed-length ``features``. The model's
``transform`` adds ``scores``, one per entry of its ``classes``, and ``prediction``, the class with
the highest score. Ties are broken in favour of the smallest label.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    col,
    get,
    lit,
)

from kinetrace.functions.matrices import iter_slices, to_matrix, to_vectors
from kinetrace.learners.folds import Folds
from kinetrace.learners.training_set import (
    Examples,
    LocalSample,
    TrainingSet,
    single_precision,
)
from kinetrace.operators.blocks import Batches, Block
from kinetrace.session import (
    map_concurrently,
    share_with_tasks,
    materialize,
    ship_package,
)

Scorer = Callable[[np.ndarray], np.ndarray]

ROW_BATCH_SIZE = 256
CONCURRENT_GROUPS = 6
# Models are copied several times in transit, and one group's models must fit in a 1 GiB heap.
MODEL_BATCH_BYTES = 48 << 20
PREDICTION_SCHEMA = "scores array<double>, prediction int"
HELD_OUT_SCHEMA = (
    f"row_id long, repeat_no int, fold_no int, label int, {PREDICTION_SCHEMA}"
)


@dataclass(eq=False)
class ClassifierModel(Model):
    """A fitted classifier."""

    classes: np.ndarray

    def __post_init__(self):
        super().__init__()

    def scores_for(
        self, classes: Sequence[int], fill_value: float | None = 0.0
    ) -> Column:
        """Align ``scores`` to ``classes``, using ``fill_value`` for classes the model lacks."""
        return align_scores(self.classes, classes, fill_value)


def align_scores(
    source_classes: Sequence[int],
    target_classes: Sequence[int],
    fill_value: float | None = 0.0,
) -> Column:
    """Reindex ``scores`` from source to target classes, using ``fill_value`` for missing ones."""
    if list(source_classes) == list(target_classes):
        return col("scores")
    scores = {int(label): col("scores")[i] for i, label in enumerate(source_classes)}
    return array(
        *(scores.get(label, lit(fill_value).cast("double")) for label in target_classes)
    )


def best_class(classes: Sequence[int]) -> Column:
    """Return the entry of ``classes`` with the highest value in ``scores``."""
    position = array_position("scores", array_max("scores")).cast("int")
    return get(lit([int(label) for label in classes]), position - 1)


@dataclass(eq=False)
class MatrixModel(ClassifierModel):
    """A model that scores a feature matrix. Only ``fitted`` classes can be predicted."""

    fitted: np.ndarray
    width: int
    scorer: Scorer

    def verdict(self, features: np.ndarray) -> dict[str, pa.Array]:
        """Return ``scores`` and ``prediction`` for each row of ``features``."""
        scores = np.empty((len(features), len(self.classes)))
        for batch in iter_slices(len(features), ROW_BATCH_SIZE):
            scores[batch] = self.scorer(features[batch])
        best_indices = np.where(self.fitted, scores, -np.inf).argmax(axis=1)
        return {
            "scores": to_vectors(scores),
            "prediction": pa.array(self.classes[best_indices]),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        get_model = share_with_tasks(dataset.sparkSession, self)
        num_features = self.width

        @arrow_udf(PREDICTION_SCHEMA)
        def classify(features: pa.Array) -> pa.Array:
            return pa.record_batch(
                get_model().verdict(to_matrix(features, num_features))
            ).to_struct_array()

        result_col = classify("features")
        return dataset.withColumns(
            {name: result_col[name] for name in ("scores", "prediction")}
        )


@dataclass(eq=False)
class Classifier(Estimator):
    """An estimator that can also fit one model per set of row weights, separately by default."""

    def __post_init__(self):
        super().__init__()

    def fit_all(self, data: TrainingSet, fits: Sequence[int]) -> list[ClassifierModel]:
        """Train one model for each index in ``fits``."""
        return map_concurrently(
            data.spark, lambda fit: self.fit(data.rows_of(fit)), fits, threads=2
        )

    def cross_fit(self, folds: Folds) -> DataFrame:
        """Return out-of-fold predictions: in each repeat, every fit scores its held-out rows."""
        fits = folds.testable()
        models = self.fit_all(folds, fits)
        prediction_dfs = [folds.spark.createDataFrame([], HELD_OUT_SCHEMA).limit(0)]
        for fit, model in zip(fits, models):
            repeat, fold = divmod(fit, folds.per_repeat)
            scored_df = model.transform(folds.rows.filter(col("weights")[fit] == 0))
            scores = model.scores_for(folds.classes)
            prediction_dfs.append(
                scored_df.select(
                    "row_id", lit(repeat), lit(fold), "label", scores, "prediction"
                )
            )
        return materialize(reduce(DataFrame.union, prediction_dfs))


@dataclass(eq=False)
class MatrixClassifier(Classifier):
    """A classifier trained on block-level aggregates, with multiple fits sharing each scan."""

    @abstractmethod
    def scorers(self, data: Examples, fits: list[int]) -> list[Scorer]:
        """Train a scoring function for each index in ``fits``."""

    def fits_at_once(self, data: Examples) -> int:
        """Return how many fits can share a scan before their aggregates or models get too large."""
        return 32

    def model_bytes(self, data: Examples) -> int:
        """Estimate the maximum size of one fitted model in bytes."""
        return 8 * data.width * (2 * len(data.classes) + 32)

    def _fit(self, dataset: DataFrame) -> MatrixModel:
        with TrainingSet(dataset) as data:
            return self._models(data, [0])[0]

    def _models(self, data: TrainingSet, fits: list[int]) -> list[MatrixModel]:
        return [
            MatrixModel(data.classes, data.counts[fit] > 0, data.width, scorer)
            for fit, scorer in zip(fits, self.scorers(data, fits))
        ]

    def _in_groups(
        self, data: TrainingSet, fits: Sequence[int], func: Callable
    ) -> list:
        groups = [
            list(fits[batch])
            for batch in iter_slices(len(fits), max(1, self.fits_at_once(data)))
        ]
        return map_concurrently(data.spark, func, groups, threads=CONCURRENT_GROUPS)

    def fit_all(self, data: TrainingSet, fits: Sequence[int]) -> list[MatrixModel]:
        groups = self._in_groups(data, fits, lambda group: self._models(data, group))
        return [model for group in groups for model in group]

    def cross_fit(self, folds: Folds) -> DataFrame:
        def fit_and_predict(group: list[int]) -> DataFrame:
            return _predict_held_out(
                folds, dict(zip(group, self._models(folds, group)))
            )

        prediction_dfs = self._in_groups(folds, folds.testable(), fit_and_predict)
        return reduce(
            DataFrame.union,
            prediction_dfs or [folds.spark.createDataFrame([], HELD_OUT_SCHEMA)],
        )


@dataclass(eq=False)
class SampledClassifier(MatrixClassifier):
    """Fit ``base`` on a seeded sample of at most ``max_rows`` labelled rows; all rows are scored.

    Each fit runs inside a single task, so many can run in parallel. Use this for hundreds of fits
    of a learner whose distributed aggregates would be larger than the input rows.
    """

    base: MatrixClassifier
    max_rows: int

    def fits_at_once(self, data: Examples) -> int:
        return MODEL_BATCH_BYTES // self.base.model_bytes(data)

    def scorers(self, data: TrainingSet, fits: list[int]) -> list[Scorer]:
        base, classes = self.base, data.classes
        num_tasks = min(len(fits), data.spark.sparkContext.defaultParallelism)

        def run_task_fits(task_id: int, block: Block) -> Iterator[tuple[int, Scorer]]:
            for fit in fits[task_id::num_tasks]:
                yield fit, base.scorers(LocalSample(block, fit, classes), [0])[0]

        scorers_by_fit = dict(
            data.on_samples(num_tasks, self.max_rows, run_task_fits, single_precision)
        )
        return [scorers_by_fit[fit] for fit in fits]


def _predict_held_out(folds: Folds, models: Mapping[int, MatrixModel]) -> DataFrame:
    fits_per_repeat = folds.per_repeat
    classes = folds.classes
    broadcast_models = folds.spark.sparkContext.broadcast(models)

    def predict_block(block: Block) -> Batches:
        for fit, model in broadcast_models.value.items():
            held_out_rows = np.flatnonzero(block["weights"][:, fit] == 0)
            yield pa.record_batch(
                {
                    "row_id": block["row_id"][held_out_rows].astype(np.int64),
                    "repeat_no": np.full(
                        len(held_out_rows), fit // fits_per_repeat, np.int32
                    ),
                    "fold_no": np.full(
                        len(held_out_rows), fit % fits_per_repeat, np.int32
                    ),
                    "label": classes[block["target"][held_out_rows]],
                    **model.verdict(block["features"][held_out_rows]),
                }
            )

    weights = F.slice("weights", min(models) + 1, max(models) - min(models) + 1)
    try:
        return materialize(
            folds.scan(array_contains(weights, 0)).rows(predict_block, HELD_OUT_SCHEMA)
        )
    finally:
        broadcast_models.destroy()
