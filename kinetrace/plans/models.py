"""Jobs for training and saving models, and for batch scoring with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.learners import presets
from kinetrace.learners.base import Classifier, ClassifierModel
from kinetrace.learners.storage import load_model, save_model
from kinetrace.operators.metrics import agreement
from kinetrace.operators.windows import BASE_DESIGN, DesignSpec
from kinetrace.plans.flags import fit_flagger, scoring_design
from kinetrace.plans.windows import WINDOW_TABLES, quarantine_windows, training_design
from kinetrace.session import materialize, run_concurrently
from kinetrace.sources.outputs import JobOutput
from kinetrace.sources.text import write_column


@dataclass(frozen=True)
class WindowModel:
    """A fitted classifier with the design and flagger needed to build its inputs from windows."""

    classifier: ClassifierModel
    design: DesignSpec = BASE_DESIGN
    flagger: ClassifierModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WindowModel:
        """Load a saved model. A standalone classifier is assumed to use ``BASE_DESIGN``."""
        model = load_model(spark, path)
        return model if isinstance(model, cls) else cls(model)


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    model: str = "bayes",
    scheme: str = "seven",
    flag: bool = False,
    lags: int = 0,
    leads: int = 0,
    classifier: Classifier | None = None,
    flagger: ClassifierModel | None = None,
) -> None:
    """Fit a preset ``model`` or a custom ``classifier`` on all valid training windows and save it.

    The saved model includes its classes, the flag, lag and lead settings, and the flagger.
    """
    design = DesignSpec(flag, lags, leads)
    rows = training_design(spark, data_dir, scheme, design)
    fitted = (classifier or presets.named(model)).fit(
        materialize(rows) if lags or leads else rows
    )
    flagger = (flagger or fit_flagger(spark, data_dir)) if flag else None
    save_model(spark, WindowModel(fitted, design, flagger), model_path)


def apply_model(
    spark: SparkSession, data_dir: str, model_path: str, flag_file: str | None = None
) -> DataFrame:
    """Classify the valid ``test_windows`` in ``data_dir`` with a saved model.

    No training data is read. Flags come from ``flag_file`` if given, else from the saved flagger.
    """
    model = WindowModel.load(spark, model_path)
    windows = scoring_design(spark, data_dir, flag_file or model.flagger, model.design)
    return model.classifier.transform(windows).drop("features")


def score_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stack: Classifier | None = None,
    baseline: Classifier | None = None,
) -> DataFrame:
    """Train and save the seven-class stack and its bagged baseline, then reload them and score.

    Both use flag and lag features and are saved under ``models``. Each model's predictions are
    written one per line in row order, and their agreement is reported.
    """
    out = JobOutput.open(spark, output, "score_table")
    flagger = fit_flagger(spark, data_dir)

    def train_and_score(name: str, classifier: Classifier) -> DataFrame:
        path = out.path(f"models/{name}")
        train_model(
            spark,
            data_dir,
            path,
            flag=True,
            lags=2,
            classifier=classifier,
            flagger=flagger,
        )
        scored = apply_model(spark, data_dir, path).withColumn("model", lit(name))
        columns = ("model", "row_id", "subject", "line_no", "flag", "prediction")
        stored = out.table(f"{name}_classes", scored.select(*columns))
        write_column(out, f"{name}_predictions", stored, "prediction")
        return stored

    stack_predictions, baseline_predictions, _ = run_concurrently(
        spark,
        lambda: train_and_score("stack", stack or presets.multiclass_stack()),
        lambda: train_and_score("baseline", baseline or presets.bagged_forest()),
        lambda: quarantine_windows(out, data_dir, *WINDOW_TABLES),
    )
    joined = stack_predictions.join(
        baseline_predictions.selectExpr("row_id", "prediction AS baseline"), "row_id"
    )
    out.report("baseline_agreement", agreement(joined, "prediction", "baseline"))
    return stack_predictions.union(baseline_predictions)
