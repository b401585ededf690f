"""Case outcome analytics: outcome rates, time to judgment and money awards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    grouping_id,
    least,
    lit,
    product,
    regexp_extract,
    replace,
    stack,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from docketry.functions.dates import month_start, parse_date
from docketry.operators.cases import moratorium_flag, with_evidence, with_outcome
from docketry.operators.events import compute_fta_flags
from docketry.operators.judgments import (
    compute_any_judgment_flags,
    is_vacated_or_set_aside,
    with_first_judgment,
)
from docketry.operators.rows import fill_periods, with_known
from docketry.operators.skew import HotKeys
from docketry.rules import DEFAULT_RULES, Rules
from docketry.schemas import Tables
from docketry.workspace import materialize

_DOLLAR_AMOUNT_PATTERN = r"\$([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]{2})?)"
_AMOUNT_TYPE = "decimal(14,2)"
_TOTAL_AMOUNT_TYPE = "decimal(38,2)"


def summarize_outcomes_by_period(
    outcomes: DataFrame, first_day: date, last_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize filing rates and outcomes per location before/during/after the state moratorium."""
    moratorium = rules.state_moratorium
    one_day = timedelta(1)
    moratorium_end = moratorium.end or last_day
    periods = {
        "before": (first_day, moratorium.start - one_day),
        "during": (moratorium.start, moratorium_end),
        "after": (moratorium_end + one_day, last_day),
    }
    period = coalesce(
        *(
            when(col("filed").between(*date_range), name)
            for name, date_range in periods.items()
        )
    )
    n_days = coalesce(
        *(
            when(col("period") == name, (end - start).days + 1)
            for name, (start, end) in periods.items()
        )
    )
    counts = (
        outcomes.groupBy("location", period.alias("period"))
        .agg(
            count("*").alias("n_cases"),
            F.sum("judgment_general").alias("n_evictions"),
            F.sum("judgment_dismissal").alias("n_dismissals"),
        )
        .dropna(subset=["location", "period"])
    )
    location_window = Window.partitionBy("location")
    baseline_rate = F.max(when(col("period") == "before", col("per_day"))).over(
        location_window
    )
    return (
        fill_periods(counts, ["location"], "period", lit(list(periods)))
        .withColumn("per_day", try_divide("n_cases", n_days))
        .select(
            "location",
            "period",
            "n_cases",
            "per_day",
            try_divide("per_day", baseline_rate).alias("pace_ratio"),
            try_divide("n_evictions", "n_cases").alias("eviction_share"),
            try_divide("n_dismissals", "n_cases").alias("dismissal_share"),
        )
    )


def summarize_outcomes_by_representation(cases: DataFrame) -> DataFrame:
    """Compute outcome shares by filing year and by landlord and tenant representation.

    ``cases`` must include the outcome, evidence and representation flags.
    """
    landlord_representation = (
        when(col("landlord_has_lawyer") == 1, "lawyer")
        .when(col("agent") == 1, "agent")
        .otherwise("none")
    )
    return cases.groupBy(
        year("filed").alias("filing_year"),
        landlord_representation.alias("landlord_help"),
        "tenant_has_lawyer",
    ).agg(
        count("*").alias("n_cases"),
        avg("judgment_general").alias("eviction_share"),
        avg("judgment_dismissal").alias("dismissal_share"),
        avg("default").alias("default_share"),
        avg("sa").alias("agreement_share"),
        avg("writ").alias("writ_share"),
    )


def build_outcome_cube(cases: DataFrame) -> DataFrame:
    """Build a cube of case counts at each stage from filing to writ, by location, month and type.

    ``level`` is the grouping id, a bitmask of the rolled-up dimensions (4, 2 and 1 respectively),
    which distinguishes subtotals from real nulls. Counts are pre-aggregated at the finest grain,
    so the cube does not expand every case eight times.
    """
    dimensions = ("location", "month", "case_type")
    flags = {
        "n_cases": lit(1),
        "n_first_appearance": "fa",
        "n_agreement": "sa",
        "n_default": "default",
        "n_eviction": "judgment_general",
        "n_dismissal": "judgment_dismissal",
        "n_writ": "writ",
    }
    return (
        cases.withColumn("month", month_start("filed"))
        .groupBy(*dimensions)
        .agg(*(F.sum(flag).alias(name) for name, flag in flags.items()))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in flags),
        )
        .select("level", *dimensions, *flags)
    )


def compare_rule_versions(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count case listings by location, measure and combination of legacy and current value."""
    judgments = tables["judgments"]
    events = tables["case_events"]
    any_judgment_flags = compute_any_judgment_flags(judgments, rules)
    flag_cols = any_judgment_flags.columns[1:]
    legacy_flags = any_judgment_flags.select(
        "case_code", struct(*flag_cols).alias("legacy")
    )
    moratoria = {
        "oregon_moratorium": rules.state_moratorium,
        "multnomah_moratorium": rules.county_moratorium,
    }
    filed = col("filed")
    comparisons = {
        **{name: (col(f"legacy.{name}"), col(name)) for name in flag_cols},
        **{
            name: (
                moratorium_flag(filed, moratorium.open_ended()),
                moratorium_flag(filed, moratorium),
            )
            for name, moratorium in moratoria.items()
        },
        "default": (zeroifnull("fta"), col("default")),
    }
    stack_args = (
        expr for name, pair in comparisons.items() for expr in (lit(name), *pair)
    )
    stack_cols = ("measure", "legacy_value", "current_value")
    return (
        tables["case_overviews"]
        .select("case_code", "location", parse_date("date").alias("filed"))
        .transform(with_outcome, judgments, rules)
        .transform(with_evidence, events, rules)
        .join(legacy_flags, "case_code", "left")
        .join(compute_fta_flags(events, rules), "case_code", "left")
        .select(
            "location", stack(lit(len(comparisons)), *stack_args).alias(*stack_cols)
        )
        .groupBy("location", *stack_cols)
        .agg(count("*").alias("n_cases"))
    )


def estimate_judgment_survival(
    cases: DataFrame, judgments: DataFrame, group_col: str, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of undecided cases by ``days`` since filing.

    Returns one curve per value of ``group_col``. Cases still undecided on ``as_of`` are
    right-censored at that date. Window functions run over one row per duration, not per case.
    """
    cutoff_date = lit(as_of)
    is_decided = coalesce(col("decided_on") <= cutoff_date, lit(False))
    survival_window = Window.partitionBy(group_col).orderBy("days")
    at_risk_window = Window.partitionBy(group_col).orderBy(desc("days"))
    return (
        with_first_judgment(cases.filter(col("filed") <= cutoff_date), judgments)
        .groupBy(
            group_col, datediff(least("decided_on", cutoff_date), "filed").alias("days")
        )
        .agg(
            count_if(is_decided).alias("n_decided"),
            count_if(~is_decided).alias("n_censored"),
        )
        .withColumn(
            "n_at_risk", F.expr("sum(n_decided + n_censored)").over(at_risk_window)
        )
        .withColumn(
            "survival",
            product(F.expr("1 - n_decided / n_at_risk")).over(survival_window),
        )
        .select(group_col, "days", "n_at_risk", "n_decided", "n_censored", "survival")
    )


def summarize_money_awards(
    cases: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count, total, exact median and maximum of money awards per location and year.

    An award is the first dollar amount in the decision of a judgment that was not vacated or set
    aside. Amounts of a trillion or more are dropped as data entry errors, and awards are
    deduplicated by case, date and amount.
    """
    amount_text = replace(
        regexp_extract("decision", _DOLLAR_AMOUNT_PATTERN, 1), lit(",")
    )
    distinct_awards = (
        judgments.filter(
            col("decision").contains("$") & ~is_vacated_or_set_aside(rules)
        )
        .transform(with_known, "amount", amount_text.try_cast(_AMOUNT_TYPE))
        .select("case_code", parse_date("date").alias("day"), "amount")
        .distinct()
    )
    group_key = struct("location", year("day").alias("judgment_year")).alias("group")
    awards = materialize(
        HotKeys.find(judgments, "case_code")
        .join(distinct_awards, cases.select("case_code", "location"))
        .select(group_key, "case_code", "amount"),
        "awards",
    )
    totals = awards.groupBy("group").agg(
        count("*").alias("n_awards"),
        count_distinct("case_code").alias("n_cases"),
        F.sum(col("amount").cast(_TOTAL_AMOUNT_TYPE)).alias("total_amount"),
        F.max("amount").cast(_TOTAL_AMOUNT_TYPE).alias("max_amount"),
    )
    return totals.join(_compute_lower_medians(awards), "group").select(
        "group.*", "n_awards", "n_cases", "total_amount", "median_amount", "max_amount"
    )


def _compute_lower_medians(awards: DataFrame) -> DataFrame:
    """Compute the exact median ``amount`` per ``group``, using the lower value for even counts.

    Amounts are counted in $100 buckets of at most 10,000 distinct values each. Cumulative bucket
    sizes identify the bucket that contains the median, so only that bucket is sorted.
    """
    amount_counts = awards.groupBy(
        "group", floor(col("amount") / 100).alias("band"), "amount"
    ).count()
    group_window = Window.partitionBy("group")
    median_buckets = (
        amount_counts.groupBy("group", "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(group_window),
                "reach": F.sum("size").over(group_window.orderBy("band")),
            }
        )
        .withColumn("place", F.expr("(total + 1) div 2 - (reach - size)"))
        .filter("place BETWEEN 1 AND size")
    )
    return (
        amount_counts.join(
            median_buckets.select("group", "band", "place"), ["group", "band"]
        )
        .withColumn("reach", F.sum("count").over(group_window.orderBy("amount")))
        .filter("place > reach - count AND place <= reach")
        .select("group", col("amount").cast(_TOTAL_AMOUNT_TYPE).alias("median_amount"))
    )
