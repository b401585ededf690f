"""Tests for the models on held-out cases with a known signal. All cases are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from docketry.models.features import build_case_features, label_eviction_outcomes
from docketry.models.forecast import forecast_filings
from docketry.models.odds import TERMS
from docketry.plans import modelling
from docketry.sources.tables import read_tables
from tests.support import read_rows, collect_sorted_rows, write_test_tables


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write filings with an upward trend, where case duration and eviction rate vary by court."""
    rng = random.Random(11)
    tables = {"case_overviews": [], "case_parties": [], "lawyers": [], "judgments": []}
    for case_id in range(5000):
        filing_date = date(2020, 1, 1) + timedelta(int(1065 * rng.random() ** 0.4))
        court = rng.randrange(5)
        has_counsel = rng.random() < 0.2
        location = rng.choice(
            [f"Court {court}"] * 30 + [None, "New" if filing_date.year > 2021 else None]
        )
        is_evicted = rng.random() < 1 / (
            1 + math.exp(1 - 0.5 * court + 1.5 * has_counsel)
        )
        judgment_date = filing_date + timedelta(
            int(rng.lognormvariate(2.5 + 0.3 * court + has_counsel, 0.3))
        )
        judgment_type = (
            "Judgment - General" if is_evicted else "Judgment - General Dismissal"
        )
        row = {"id": case_id, "case_year": 2022, "case_code": f"C{case_id}"}
        tables["case_overviews"].append(
            {**row, "date": f"{filing_date:%m/%d/%Y}", "location": location}
        )
        tables["case_parties"].append(
            {**row, "name": "Roe, Sam", "party_side": "Defendant"}
        )
        tables["lawyers"] += [{**row, "party_name": "Roe, Sam"}] * has_counsel
        tables["judgments"].append(
            {**row, "date": f"{judgment_date:%m/%d/%Y}", "case_type": judgment_type}
        )
    return write_test_tables(tmp_path_factory.mktemp("planted"), **tables)


def read_metrics(path) -> dict[str, float]:
    return {row["metric"]: row["value"] for row in read_rows(path)}


def test_eviction_model_uses_all_landlords_of_a_case(spark, tmp_path):
    tables = {"case_overviews": [], "case_parties": [], "judgments": []}
    landlord_outcomes = [
        ("Stern LLC", "Judgment - General"),
        ("Mild LLC", "Judgment - General Dismissal"),
    ]
    for case_id in range(500):
        landlord, judgment_type = landlord_outcomes[case_id % 2]
        filing_date = f"{date(2020, 1, 1) + timedelta(2 * case_id):%m/%d/%Y}"
        row = {
            "id": case_id,
            "case_year": 2022,
            "case_code": f"C{case_id}",
            "date": filing_date,
        }
        tables["case_overviews"].append(row)
        tables["judgments"].append({**row, "case_type": judgment_type})
        tables["case_parties"] += [
            {**row, "id": 2 * case_id + index, "name": name, "party_side": "Plaintiff"}
            for index, name in enumerate(["Acme Management", landlord])
        ]
    data_dir = write_test_tables(tmp_path / "data", **tables)
    predictions_df = modelling.eviction_judgment_model(
        spark, data_dir, str(tmp_path / "out")
    )
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df, "label", "probability")
    ).T
    assert (
        probabilities[labels == 1].min() > 0.7
        and probabilities[labels == 0].max() < 0.3
    )


def test_odds_ratios_match_logistic_regression_on_unaggregated_cases(
    spark, typical_dir
):
    cases_df = label_eviction_outcomes(
        build_case_features(read_tables(spark, typical_dir))
    ).checkpoint()
    training_df = VectorAssembler(
        inputCols=list(TERMS), outputCol="features"
    ).transform(cases_df)
    estimator = LogisticRegression(
        regParam=1 / cases_df.count(), standardization=False, tol=1e-12
    )
    model = estimator.fit(training_df)
    expected = dict(
        zip(["intercept", *TERMS], np.exp([model.intercept, *model.coefficients]))
    )
    actual = dict(
        collect_sorted_rows(
            modelling.representation_effect(spark, typical_dir), "term", "odds_ratio"
        )
    )
    assert actual == pytest.approx(expected, rel=1e-5)
