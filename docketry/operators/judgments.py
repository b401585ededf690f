"""Derive case outcomes from judgment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc_nulls_first,
    expr,
    lit,
    rank,
    when,
)

from docketry.functions.dates import parse_date
from docketry.functions.lists import collect_in_order, list_text
from docketry.functions.text import NULL_TEXT, any_flag, is_one_of, matches
from docketry.operators.rows import ROW_ORDER, with_row_order
from docketry.rules import DEFAULT_RULES, MULTIPLE_JUDGMENTS, Rules


def is_vacated_or_set_aside(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a judgment was vacated or set aside."""
    return matches("decision", f"{rules.vacated_pattern}|{rules.set_aside_pattern}")


def is_effective(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a judgment can decide its case: not supplemental, vacated or set aside."""
    return ~(
        matches("case_type", rules.supplemental_pattern)
        | is_vacated_or_set_aside(rules)
    )


def creates_lien(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a judgment creates a lien.

    Supplemental and set-aside judgments count; vacated judgments do not.
    """
    return matches("case_type", rules.lien_pattern) & ~matches(
        "decision", rules.vacated_pattern
    )


def is_stipulated(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a judgment was agreed by the parties, even if vacated or set aside."""
    return matches("decision", rules.stipulated_pattern)


def is_default_judgment(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a judgment was entered for failure to appear, even if vacated or set aside."""
    return matches("decision", rules.default_pattern)


def judgment_type() -> Column:
    """Return the judgment type with nulls replaced by ``NULL_TEXT``, for use as a column name."""
    return coalesce("case_type", lit(NULL_TEXT))


def filter_effective_judgments(
    judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep effective judgments that have a case code and add the parsed date as ``day``."""
    effective_df = judgments.filter(col("case_code").isNotNull() & is_effective(rules))
    return effective_df.withColumn("day", parse_date("date"))


def get_final_judgments(
    judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the effective judgments on each case's latest judgment date.

    Returns the date (``max_date``), judgment count (``n``), distinct type count (``n_distinct``)
    and list of types (``judgment``). Cases with an undated effective judgment are omitted because
    their latest judgment cannot be determined.

    Pre-aggregation limits the window input to one row per case, day and type.
    """
    daily_counts = (
        with_row_order(filter_effective_judgments(judgments, rules))
        .groupBy("case_code", "day", "case_type")
        .agg(count("*").alias("n"), F.min(ROW_ORDER).alias(ROW_ORDER))
    )
    recency_window = Window.partitionBy("case_code").orderBy(desc_nulls_first("day"))
    return (
        daily_counts.withColumn("recency", rank().over(recency_window))
        .filter("recency = 1 AND day IS NOT NULL")
        .groupBy("case_code", col("day").alias("max_date"))
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_distinct"),
            list_text(collect_in_order([ROW_ORDER], "case_type")["case_type"]).alias(
                "judgment"
            ),
        )
    )


def summarize_judgments(
    judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each case's final judgment label and date, plus flags over all its judgments.

    ``judgment`` is the type on the latest date, or ``MULTIPLE`` if the list of those types would
    contain a semicolon. It and ``max_date`` are null for cases that :func:`get_final_judgments`
    omits. The latest date has multiple types if and only if its max and min type differ, so the
    summary needs only one aggregation with fixed-size state per case.
    """
    flagged_df = judgments.dropna(subset="case_code").select(
        "case_code",
        "case_type",
        parse_date("date").alias("day"),
        is_effective(rules).alias("effective"),
        creates_lien(rules).alias("lien"),
        is_stipulated(rules).alias("stipulated"),
        is_default_judgment(rules).alias("by_default"),
    )
    summary_df = flagged_df.groupBy("case_code").agg(
        expr("max(struct(day, case_type)) FILTER (WHERE effective)").alias("greatest"),
        expr("min(struct(-unix_date(day), case_type)) FILTER (WHERE effective)").alias(
            "least"
        ),
        expr("bool_and(day IS NOT NULL) FILTER (WHERE effective)").alias("decided"),
        any_flag(col("lien")).alias("judgment_creates_lien"),
        any_flag(col("stipulated")).alias("stipulated_judgment"),
        any_flag(col("by_default")).alias("default_judgment"),
    )
    last_type = col("greatest.case_type")
    is_multiple = ~last_type.eqNullSafe(col("least.case_type")) | last_type.contains(
        ";"
    )
    label = when(is_multiple, MULTIPLE_JUDGMENTS).otherwise(
        coalesce(last_type, lit(NULL_TEXT))
    )
    return summary_df.select(
        "case_code",
        when(col("decided"), label).alias("judgment"),
        when(col("decided"), col("greatest.day")).alias("max_date"),
        "judgment_creates_lien",
        "stipulated_judgment",
        "default_judgment",
    )


def compute_any_judgment_flags(
    judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the legacy outcome rule: flag each category that any of a case's judgments is in.

    Vacated and set-aside judgments are included.
    """
    flag_types = {
        "judgment_general": rules.legacy_general_judgments,
        "judgment_creates_lien": rules.legacy_lien_judgments,
        "judgment_dismissal": rules.legacy_dismissal_judgments,
    }
    flags = [
        any_flag(is_one_of("case_type", types)).alias(name)
        for name, types in flag_types.items()
    ]
    return judgments.dropna(subset="case_code").groupBy("case_code").agg(*flags)


def count_judgment_types(judgments: DataFrame) -> DataFrame:
    """Count judgments (``n``) per case and ``column_name``, the type's indicator column."""
    column_name = concat(lit("case_type_"), judgment_type()).alias("column_name")
    grouped = judgments.dropna(subset="case_code").groupBy("case_code", column_name)
    return grouped.agg(count("*").alias("n"))


def with_first_judgment(cases: DataFrame, judgments: DataFrame) -> DataFrame:
    """Add ``decided_on``, the earliest date of any judgment on or after ``filed``.

    Only distinct dates are collected, so each array is bounded by the case's date range.
    """
    dates_df = judgments.groupBy("case_code").agg(
        collect_set(parse_date("date")).alias("days")
    )
    first_date = expr("array_min(filter(days, day -> day >= filed))")
    return (
        cases.join(dates_df, "case_code", "left")
        .withColumn("decided_on", first_date)
        .drop("days")
    )
