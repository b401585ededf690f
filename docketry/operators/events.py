"""Classification of docket events: appearances, agreements, writs and failures to appear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from docketry.functions.dates import parse_date
from docketry.functions.text import any_flag, to_flag, is_one_of, matches
from docketry.operators.rows import ROW_ORDER, with_row_order
from docketry.rules import DEFAULT_RULES, Rules
from docketry.schemas import EVENT_FIELDS


def is_first_appearance(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an event, held or canceled, is a first appearance before the cutoff."""
    before_cutoff = parse_date("date") < lit(rules.first_appearance_before)
    return is_one_of("title", rules.first_appearance_titles) & before_cutoff


def is_agreement_event(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an event creates, mediates or enforces a stipulated agreement."""
    return is_one_of("title", rules.stipulation_titles)


def mentions_writ(rules: Rules = DEFAULT_RULES) -> Column:
    """The flat file's wide test for a writ, which "Written Notice" passes too."""
    return matches("title", rules.writ_mention_pattern)


def is_writ(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an event is an actual writ."""
    return matches("title", rules.writ_pattern)


def is_hearing(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an event is a hearing, held or canceled."""
    return matches("title", rules.hearing_pattern)


def is_failure_to_appear(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an event's result records that a party did not appear."""
    return matches("result", rules.fta_pattern)


def normalize_event_title() -> Column:
    """Trim and lowercase the event title to remove data entry inconsistencies."""
    return lower(trim("title"))


def summarize_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate events into per-case evidence flags in a single pass."""
    return (
        events.dropna(subset="case_code")
        .groupBy("case_code")
        .agg(
            any_flag(is_first_appearance(rules)).alias("fa"),
            any_flag(is_agreement_event(rules)).alias("stipulated_event"),
            any_flag(mentions_writ(rules)).alias("writ"),
            any_flag(is_failure_to_appear(rules)).alias("default_event"),
        )
    )


def compute_fta_flags(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the legacy failure-to-appear flags for each case.

    ``fta`` and ``fta_default`` check every event for an exact result match. ``fta_first`` checks
    only the first event whose title mentions a hearing, by row order rather than date.
    """
    hearing_order = when(
        matches("title", rules.hearing_mention_pattern), col(ROW_ORDER)
    )
    missed_first_hearing = min_by(to_flag(is_failure_to_appear(rules)), hearing_order)
    return (
        with_row_order(events.dropna(subset="case_code"))
        .groupBy("case_code")
        .agg(
            any_flag(is_one_of("result", rules.legacy_fta_results)).alias("fta"),
            any_flag(is_one_of("result", rules.legacy_fta_default_results)).alias(
                "fta_default"
            ),
            zeroifnull(missed_first_hearing).alias("fta_first"),
        )
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by case and content, keeping the first and adding ``n_copies``.

    Events with a null ``case_code`` are never treated as duplicates.
    """
    event_key = struct("case_year", "id")
    orphan_key = when(isnull("case_code"), event_key)
    return (
        events.groupBy("case_code", *EVENT_FIELDS, orphan_key)
        .agg(F.min(event_key).alias("first"), count("*").alias("n_copies"))
        .select("first.id", "case_code", *EVENT_FIELDS, "first.case_year", "n_copies")
    )
