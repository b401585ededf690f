"""Association of representation and the moratorium with the odds of an eviction judgment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from docketry.models.features import label_eviction_outcomes

TERMS = ("tenant_has_lawyer", "landlord_has_lawyer", "agent", "oregon_moratorium")


def estimate_odds_ratios(cases: DataFrame) -> DataFrame:
    """Estimate each flag's odds ratio using logistic regression with a unit L2 penalty.

    The likelihood depends only on the case and eviction counts for each of the 16 flag
    combinations, so a single aggregation gives an exact fit without a scan per iteration.
    The ratios are null unless both outcomes occur.
    """
    grouped_counts = (
        label_eviction_outcomes(cases).groupBy(*TERMS).agg(count("*"), F.sum("label"))
    )
    cells = np.array(grouped_counts.collect(), dtype=np.int64).reshape(
        -1, len(TERMS) + 2
    )
    design = np.insert(cells[:, :-2], 0, 1, axis=1)
    n_cases, n_evictions = cells[:, -2], cells[:, -1]
    if 0 < n_evictions.sum() < n_cases.sum():
        ratios = pa.array(
            np.exp(_fit_logistic_regression(design, n_cases, n_evictions))
        )
    else:
        ratios = pa.nulls(design.shape[1], pa.float64())
    result = {
        "term": ["intercept", *TERMS],
        "odds_ratio": ratios,
        "n_cases": n_cases @ design,
    }
    return cases.sparkSession.createDataFrame(pa.table(result))


def _fit_logistic_regression(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit the coefficients by Newton's method, capping the step size to avoid overshooting.

    The intercept is not penalised.
    """
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (trials * probability - successes) + penalty @ coefficients
        )
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        coefficients -= step / max(1.0, step_norm)
        if step_norm < 1e-10:
            return coefficients
    raise RuntimeError("the logistic regression did not converge")
