"""Models trained on earlier filings and used to score later ones.

Both are linear models over hashed features. A fixed L2 penalty shrinks estimates for courts and
landlords with few cases towards the mean, and has less effect as their case counts grow.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    percentile_approx,
    zeroifnull,
)

from docketry.models.features import label_eviction_outcomes, build_feature_hasher
from docketry.workspace import materialize

MAX_DAYS_TO_JUDGMENT = 730
_L2_PENALTY = 10.0


@dataclass(frozen=True)
class PredictionResult:
    """Scored test cases and their evaluation metrics."""

    cases: DataFrame
    metrics: dict[str, float | None]


def predict_evictions(
    cases: DataFrame, cutoff: date, model_path: str
) -> PredictionResult:
    """Predict the ``probability`` of eviction vs. dismissal for cases filed on or after ``cutoff``.

    If the training set is empty, every case gets a probability of 0.5.
    """
    train_df, test_df = _train_test_split(
        label_eviction_outcomes(cases), "label", cutoff
    )
    n_training = train_df.count()
    if n_training:
        estimator = LogisticRegression(**_ridge_params(n_training), family="binomial")
        model = _save_and_reload(_fit_pipeline(estimator, train_df), model_path)
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(0.5)
    scored = materialize(
        test_df.select("case_code", "label", probability.alias("probability"))
    )
    metrics = scored.agg(
        count("*").alias("n_scored"),
        avg("label").alias("mean_label"),
        avg("probability").alias("mean_probability"),
    ).first()
    has_both_outcomes = metrics.n_scored > 0 and 0 < metrics.mean_label < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(scored) if has_both_outcomes else None
    return PredictionResult(
        scored, {"n_training": n_training, **metrics.asDict(), "area_under_roc": auc}
    )


def predict_days_to_judgment(
    cases: DataFrame, cutoff: date, model_path: str
) -> PredictionResult:
    """Return ``predicted_days`` from filing to final judgment for cases filed on or after ``cutoff``.

    Courts and counsel affect durations multiplicatively, so the target is log-transformed.
    Predictions are then shifted by the median residual, since the median minimises absolute error.
    The baseline predicts the training median for every case.
    """
    durations = cases.withColumn("actual_days", datediff("max_date", "filed"))
    valid_durations = durations.filter(
        col("actual_days").between(0, MAX_DAYS_TO_JUDGMENT)
    )
    train_df, test_df = _train_test_split(valid_durations, "actual_days", cutoff)
    n_training, median = train_df.agg(
        count("*"), zeroifnull(F.median("actual_days"))
    ).first()
    if n_training:
        train_df = train_df.withColumn("label", log1p("actual_days"))
        model = _fit_pipeline(
            LinearRegression(**_ridge_params(n_training), solver="l-bfgs"), train_df
        )
        median_residual = percentile_approx(
            col("label") - col("prediction"), 0.5, accuracy=200
        )
        (shift,) = model.transform(train_df).agg(median_residual).first()
        days_sql = f"greatest(0D, least({MAX_DAYS_TO_JUDGMENT}D, expm1(prediction + {shift!r}D)))"
        to_days = SQLTransformer(
            statement=f"SELECT *, {days_sql} AS predicted_days FROM __THIS__"
        )
        test_df = _save_and_reload(
            PipelineModel([*model.stages, to_days]), model_path
        ).transform(test_df)
    else:
        test_df = test_df.withColumn("predicted_days", lit(median))
    scored = test_df.select("case_code", "actual_days", "predicted_days")
    metrics = scored.agg(
        count("*").alias("n_scored"),
        avg(F.abs(col("actual_days") - col("predicted_days"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("actual_days") - median)).alias("baseline_mean_absolute_error"),
    ).first()
    return PredictionResult(scored, {"n_training": n_training, **metrics.asDict()})


def _train_test_split(
    cases: DataFrame, target: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(
        cases.select("case_code", "filed", target, "traits"), "examples"
    )
    before_cutoff = col("filed") < lit(cutoff)
    return examples.filter(before_cutoff), examples.filter(~before_cutoff)


def _ridge_params(n_examples: int) -> dict[str, float | bool]:
    return {
        "regParam": _L2_PENALTY / n_examples,
        "standardization": False,
        "maxIter": 60,
        "tol": 1e-5,
    }


def _fit_pipeline(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    return Pipeline(stages=[build_feature_hasher(), estimator]).fit(train_df)


def _save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload the model so that scoring uses the same artifact as downstream consumers."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
