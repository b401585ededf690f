"""Case features that are available before the outcome is decided."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from docketry.operators.cases import get_latest_cases, moratorium_flag, with_outcome
from docketry.operators.lawyers import REPRESENTATION_FLAGS, with_representation
from docketry.operators.parties import get_named_landlords
from docketry.rules import DEFAULT_RULES, Rules
from docketry.schemas import Tables

# To avoid target leakage, none of these depends on a case's status or judgments.
CATEGORICAL_COLUMNS = ("location", "case_type")
FLAG_COLUMNS = (*REPRESENTATION_FLAGS, "oregon_moratorium")

# Landlords are hashed before aggregation, so this also caps the landlord features per case.
N_BUCKETS = 1 << 16


def build_case_features(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per case with a filing date, with ``FLAG_COLUMNS``, ``traits`` and outcome.

    ``traits`` holds a term for each ``CATEGORICAL_COLUMNS`` value, set flag and landlord bucket.
    """
    bucket = pmod(xxhash64("landlord_key"), N_BUCKETS)
    landlords_by_case = get_named_landlords(tables["case_parties"]).groupBy("case_code")
    return (
        get_latest_cases(tables["case_overviews"])
        .dropna(subset="filed")
        .withColumn(
            "oregon_moratorium", moratorium_flag(col("filed"), rules.state_moratorium)
        )
        .join(
            landlords_by_case.agg(collect_set(bucket).alias("landlords")),
            "case_code",
            "left",
        )
        .transform(with_representation, tables["lawyers"], tables["case_parties"])
        .transform(with_outcome, tables["judgments"], rules)
        .withColumn("traits", _build_feature_terms())
        .drop("landlords")
    )


def label_eviction_outcomes(cases: DataFrame) -> DataFrame:
    """Filter to cases ending in eviction or dismissal, and add ``label`` (1 for an eviction)."""
    decided_cases = cases.filter("judgment_general = 1 OR judgment_dismissal = 1")
    return decided_cases.withColumn("label", col("judgment_general"))


def build_feature_hasher() -> HashingTF:
    """Build a hasher that needs no court or landlord vocabulary and accepts unseen or null ones."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=N_BUCKETS, binary=True
    )


def _build_feature_terms() -> Column:
    case_terms = array(
        *(concat(lit(f"{name}="), name) for name in CATEGORICAL_COLUMNS),
        *(when(col(name) == 1, name) for name in FLAG_COLUMNS),
    )
    landlord_terms = transform(
        "landlords", lambda bucket: concat(lit("landlord="), bucket)
    )
    return array_compact(concat(case_terms, coalesce(landlord_terms, array())))
