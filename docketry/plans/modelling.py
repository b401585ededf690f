"""Jobs that train, save and evaluate statistical models."""

from __future__ import annotations

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from docketry.models import forecast, odds, predictions, segments
from docketry.models.features import build_case_features
from docketry.plans import defaults
from docketry.plans.inputs import InputTables
from docketry.rules import DEFAULT_RULES, Rules
from docketry.sources.tables import read_tables, write_table
from docketry.workspace import new_scratch_dir

_log = logging.getLogger(__name__)


def eviction_judgment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2022, 7, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train an eviction vs. dismissal classifier and score the filings after the training period.

    The model and its holdout metrics are saved under ``out_dir``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "eviction_judgment_model")
    features = _load_features(spark, data_dir, rules)
    result = predictions.predict_evictions(
        features, cutoff, f"{out_dir}/eviction_model"
    )
    return _report_metrics(result, out_dir, "eviction_model_metrics")


def days_to_judgment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2022, 4, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a model of days to final judgment and score the filings after the training period.

    The model, its holdout error and the baseline error are saved under ``out_dir``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "days_to_judgment_model")
    features = _load_features(spark, data_dir, rules)
    result = predictions.predict_days_to_judgment(
        features, cutoff, f"{out_dir}/duration_model"
    )
    return _report_metrics(result, out_dir, "duration_model_metrics")


def representation_effect(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate adjusted odds ratios of eviction for lawyers, agents and the moratorium.

    An odds ratio below 1 is associated with fewer evictions. This does not imply causation: tenants
    who find a lawyer may have stronger cases to begin with.
    """
    return odds.estimate_odds_ratios(_load_features(spark, data_dir, rules))


def landlord_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_segments: int = 4,
    min_cases: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster repeat filers by volume, representation and outcomes, and write a segment report.

    Segments capture filing patterns, such as filing through lawyers or through agents. Segment IDs
    are arbitrary; the report summarizes each segment.
    """
    out_dir = out_dir or new_scratch_dir(spark, "landlord_segments")
    inputs = InputTables(spark, data_dir, rules)
    profiles = segments.build_landlord_profiles(
        inputs.represented(inputs.outcomes), inputs.parties, min_cases
    )
    segmented = segments.with_segments(profiles, n_segments)
    write_table(segments.summarize_segments(segmented), out_dir, "segment_report")
    return segmented.drop("point")


def filing_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = defaults.FIRST_DAY,
    last_month: date = date(2022, 8, 1),
    horizon: int = 3,
) -> DataFrame:
    """Forecast each county's monthly filings after ``last_month``, alongside the actual counts.

    Intended for court and legal aid capacity planning. Pass an earlier ``last_month`` to run a
    backtest.
    """
    cases = InputTables(spark, data_dir).cases
    return forecast.forecast_filings(cases, first_month, last_month, horizon)


def _load_features(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    table_names = ("case_overviews", "case_parties", "lawyers", "judgments")
    return build_case_features(read_tables(spark, data_dir, table_names), rules)


def _report_metrics(
    result: predictions.PredictionResult, out_dir: str, name: str
) -> DataFrame:
    _log.info("%s: %s", name, result.metrics)
    values = pa.array(result.metrics.values(), pa.float64())
    metrics = pa.table({"metric": list(result.metrics), "value": values})
    write_table(
        result.cases.sparkSession.createDataFrame(metrics).coalesce(1), out_dir, name
    )
    return result.cases
