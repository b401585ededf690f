"""Datasets for external release: legal aid work lists and anonymized public outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
    year,
    zeroifnull,
)

from docketry.analytics.filings import get_case_zip_codes
from docketry.functions.dates import month_start, parse_date
from docketry.functions.names import name_key
from docketry.functions.text import matches
from docketry.operators.events import is_failure_to_appear
from docketry.operators.parties import get_named_tenants
from docketry.operators.rows import ROW_ORDER, first_per_key, union_all, with_row_order
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import DEFAULT_RULES, Rules
from docketry.workspace import materialize

# Quasi-identifier columns retained at each generalization level, from finest to coarsest.
GENERALIZATION_LEVELS = (
    ("location", "zip", "filing_year", "month"),
    ("location", "filing_year", "month"),
    ("location", "filing_year"),
    ("filing_year",),
)
PUBLIC_FLAGS = (
    "landlord_has_lawyer",
    "tenant_has_lawyer",
    "judgment_general",
    "judgment_dismissal",
    "default",
    "sa",
    "writ",
)


def find_unrepresented_tenants(
    cases: DataFrame,
    parties: DataFrame,
    lawyers: DataFrame,
    events: DataFrame,
    as_of_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return tenants without a lawyer in cases that have a court date after ``as_of_date``.

    Removed tenants, struck-out lawyers and canceled dates are excluded. A tenant's name and address
    come from their first party record, preferring records that have an address.
    """
    is_scheduled = isnull("canceled") & matches("title", rules.court_date_pattern)
    upcoming = events.filter(is_scheduled & (parse_date("date") > lit(as_of_date)))
    hearings = upcoming.groupBy("case_code").agg(
        F.min(parse_date("date")).alias("hearing_date")
    )
    pending_cases = cases.select("case_code", "location").join(hearings, "case_code")

    key_cols = ["case_code", "tenant_key"]
    tenant_rows = with_row_order(get_named_tenants(parties.filter(isnull("removed"))))
    tenant_rows = tenant_rows.select(*key_cols, "name", "addr", ROW_ORDER)
    tenants = first_per_key(tenant_rows, key_cols, isnull("addr"), ROW_ORDER)
    clients = lawyers.filter("striked IS NOT TRUE").select(
        "case_code", name_key("party_name")
    )
    unrepresented = tenants.join(
        clients.toDF(*key_cols).distinct(), key_cols, "left_anti"
    )
    joined = HotKeys.find(parties, "case_code").join(unrepresented, pending_cases)
    return joined.select(*key_cols, "name", "addr", "location", "hearing_date")


def find_default_evictions(
    flagged_cases: DataFrame,
    events: DataFrame,
    min_notice_days: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return default evictions with a summary of service events up to the judgment date.

    ``flagged_cases`` holds cases with their outcome and evidence flags. The notice period runs from
    the first service to the first failure to appear, falling back to the judgment date. Events are
    pre-aggregated to one row per case and day, which bounds the join fan-out.
    """

    def equals_normalized(column: str, text: str) -> Column:
        return lower(trim(column)) == text.lower()

    is_service = equals_normalized("title", rules.service_title)
    conditions = {
        "n_served": is_service & equals_normalized("status", rules.served_status),
        "n_unserved": is_service & equals_normalized("status", rules.unserved_status),
        "n_missed": is_failure_to_appear(rules),
    }
    daily_counts = (
        events.filter(is_service | conditions["n_missed"])
        .groupBy(col("case_code").alias("code"), parse_date("date").alias("day"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    finding = (
        when(isnull("served"), "not_served")
        .when(col("notice_days") < min_notice_days, "short_notice")
        .when(col("n_unserved") > 0, "failed_service")
        .otherwise("none")
    )
    first_served, first_missed = (
        F.min(when(col(n) > 0, col("day"))) for n in ("n_served", "n_missed")
    )
    return (
        flagged_cases.filter("judgment_general = 1 AND `default` = 1")
        .selectExpr("case_code", "location", "max_date AS judged")
        .join(daily_counts, expr("case_code = code AND day <= judged"), "left")
        .groupBy("case_code", "location", "judged")
        .agg(
            first_served.alias("served"),
            first_missed.alias("missed"),
            datediff(coalesce(first_missed, "judged"), first_served).alias(
                "notice_days"
            ),
            zeroifnull(F.sum("n_unserved")).alias("n_unserved"),
        )
        .withColumn("finding", finding)
    )


def anonymize_cases(
    flagged_cases: DataFrame, parties: DataFrame, min_group_size: int
) -> DataFrame:
    """Return each case's flags with its location and date generalized for k-anonymity.

    At each ``level``, from finest to coarsest, the remaining cases are grouped by that level's
    columns, and groups of at least ``min_group_size`` are released with their ``group_size``.
    Cases that qualify at no level have a null level and must be suppressed. Levels are computed
    on aggregated counts, so a group's rows are never shuffled into a single task.
    """
    quasi_ids = GENERALIZATION_LEVELS[0]
    dated_cases = flagged_cases.withColumns(
        {"filing_year": year("filed"), "month": month_start("filed")}
    )
    cases = dated_cases.join(get_case_zip_codes(parties), "case_code", "left")
    cases = materialize(
        cases.select("case_code", struct(*quasi_ids).alias("cell"), *PUBLIC_FLAGS)
    )

    remaining = materialize(cases.groupBy("cell").count(), "cells")
    released = []
    for level, level_cols in enumerate(GENERALIZATION_LEVELS):
        masked_cols = (
            when(lit(name in level_cols), col("cell")[name]).alias(name)
            for name in quasi_ids
        )
        cells = remaining.select("cell", "count", struct(*masked_cols).alias("shown"))
        group_sizes = cells.groupBy("shown").agg(F.sum("count").alias("group_size"))
        cells = materialize(
            cells.join(group_sizes, "shown").withColumn("level", lit(level)), "cells"
        )
        released.append(cells.filter(col("group_size") >= min_group_size))
        remaining = cells.filter(col("group_size") < min_group_size)
    generalized = spread_join(cases, union_all(released), ["cell"], "left")
    return generalized.select("level", "shown.*", "group_size", *PUBLIC_FLAGS)
