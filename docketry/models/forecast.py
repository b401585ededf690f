"""Forecasts of monthly filings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, months_between

from docketry.analytics.filings import count_monthly_filings
from docketry.workspace import checkpoint

_SHARE_HALF_LIFE_MONTHS = 9
_TREND_DAMPING = 0.8
_LEVEL_SMOOTHING_RATES = (0.2, 0.35, 0.5, 0.65)
_TREND_SMOOTHING_RATES = (0.0, 0.1, 0.2)


def forecast_filings(
    cases: DataFrame, first_month: date, last_month: date, horizon: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` filings per location for the months after ``last_month``.

    Most courts have too few cases to fit their own trend, so the forecast is top-down: the trend
    is fitted to the statewide monthly series and allocated by each court's recency-weighted share.
    Only the months from ``first_month`` to ``last_month`` are used for training.
    """
    end_index = last_month.year * 12 + last_month.month - 1 + horizon
    monthly = checkpoint(
        count_monthly_filings(
            cases, first_month, date(end_index // 12, end_index % 12 + 1, 1)
        ).withColumn("ahead", months_between("month", lit(last_month)).cast("int"))
    )
    weighted_filings = expr(
        f"if(ahead <= 0, filings * pow(2, ahead / {_SHARE_HALF_LIFE_MONTHS}), 0)"
    )
    totals = (
        F.sum("filings").alias("filings"),
        F.sum(weighted_filings).alias("recent"),
    )
    state_totals = sorted(
        monthly.filter("ahead <= 0").groupBy("ahead").agg(*totals).collect()
    )
    state_forecast = lit(
        _forecast_damped_trend([row.filings for row in state_totals], horizon)
    )
    share = col("recent") / sum(row.recent for row in state_totals)
    return (
        monthly.withColumn(
            "recent", F.sum(weighted_filings).over(Window.partitionBy("location"))
        )
        .filter("ahead > 0 AND recent > 0")
        .select(
            "location",
            "month",
            col("filings").alias("actual"),
            (share * element_at(state_forecast, col("ahead"))).alias("forecast"),
        )
    )


def _forecast_damped_trend(series: Sequence[int], horizon: int) -> list[float]:
    """Forecast using damped-trend exponential smoothing.

    The smoothing rates are chosen by grid search to minimise the one-step-ahead absolute error.
    """

    def smooth(level_rate: float, trend_rate: float) -> tuple[float, float, float]:
        total_error = 0.0
        level = float(series[0] if series else 0)
        trend = 0.0
        for value in series[1:]:
            trend *= _TREND_DAMPING
            residual = value - level - trend
            total_error += abs(residual)
            level += trend + level_rate * residual
            trend += level_rate * trend_rate * residual
        return total_error, level, trend

    _, level, trend = min(
        smooth(*rates)
        for rates in product(_LEVEL_SMOOTHING_RATES, _TREND_SMOOTHING_RATES)
    )
    cumulative_trend = accumulate(
        trend * _TREND_DAMPING**step for step in range(1, horizon + 1)
    )
    return [max(0.0, level + offset) for offset in cumulative_trend]
