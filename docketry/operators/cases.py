"""Case records and the labels derived from their filing date, status, judgments and docket.

Each ``with_*`` function adds columns to a table with a ``case_code``. The child table is first
aggregated to one row per case, so the joins avoid skew and share the same partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    rank,
    struct,
    when,
    zeroifnull,
)

from docketry.functions.dates import parse_date
from docketry.functions.text import to_flag, is_one_of, matches, null_to_zero
from docketry.operators.events import (
    summarize_events,
    is_failure_to_appear,
    is_first_appearance,
    mentions_writ,
    is_agreement_event,
)
from docketry.operators.judgments import (
    creates_lien,
    is_default_judgment,
    is_effective,
    is_stipulated,
    summarize_judgments,
)
from docketry.operators.rows import union_all
from docketry.operators.skew import HotKeys, spread_join
from docketry.rules import (
    CLOSED_STATUS,
    DEFAULT_RULES,
    NO_JUDGMENT,
    OPEN_STATUS,
    Moratorium,
    Rules,
)
from docketry.schemas import OVERVIEW_FIELDS


def get_latest_cases(overviews: DataFrame) -> DataFrame:
    """Return each case's listing with the latest ``case_year``, adding the filing date ``filed``.

    Each field is aggregated separately so that unused columns can be pruned from the scan.
    """
    year = zeroifnull("case_year")
    return overviews.groupBy("case_code").agg(
        *(max_by(name, year).alias(name) for name in OVERVIEW_FIELDS),
        F.max("case_year").alias("case_year"),
        max_by(parse_date("date"), year).alias("filed"),
    )


def with_unlisted_cases(overviews: DataFrame, *child_tables: DataFrame) -> DataFrame:
    """Append a placeholder row, null except for its code, for each case found only in child tables.

    This returns the same rows as a full outer join but stays partitioned by ``case_code``, so
    downstream joins do not reshuffle the increasingly wide rows.
    """
    placeholders = _distinct_case_codes(child_tables).withColumn("stands_in", lit(True))
    listings_first = Window.partitionBy("case_code").orderBy(
        asc_nulls_first("stands_in")
    )
    return (
        overviews.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("rank", rank().over(listings_first))
        .filter("rank = 1")
        .select(overviews.columns)
    )


def enrich_listings(
    listings: DataFrame,
    child_tables: Sequence[DataFrame],
    enrich: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return the listings with the columns that ``enrich`` adds by ``case_code``.

    A case found only in a child table gets a placeholder listing with null overview fields.

    Normally the rows are shuffled once by case code and all joins reuse that partitioning.
    However, listings restored from an export can have any number of duplicate or null codes. If
    there are such ``hot_keys``, each distinct code is enriched once and the result is joined back
    to the listings with a skew-aware join.
    """
    if not hot_keys.hashes:
        return enrich(with_unlisted_cases(listings, *child_tables))
    listed_codes = listings.select("case_code").distinct()
    unlisted_codes = _distinct_case_codes(child_tables).join(
        listed_codes, "case_code", "left_anti"
    )
    join_key = struct("case_code")
    all_listings = listings.unionByName(
        unlisted_codes, allowMissingColumns=True
    ).withColumn("code", join_key)
    cases = (
        enrich(listed_codes.union(unlisted_codes))
        .withColumn("code", join_key)
        .drop("case_code")
    )
    return (
        HotKeys.find(listings.withColumn("code", join_key), "code")
        .join(all_listings, cases)
        .drop("code")
    )


def moratorium_flag(filed: Column, moratorium: Moratorium) -> Column:
    """Return 1 if the case was filed under the moratorium, 0 if not, and null if unknown."""
    is_covered = filed >= lit(moratorium.start)
    if moratorium.end is not None:
        is_covered &= filed <= lit(moratorium.end)
    if moratorium.location is not None:
        is_covered &= col("location") == moratorium.location
    return to_flag(is_covered)


def with_outcome(
    cases: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the final ``judgment``, its date ``max_date`` and the three judgment flags.

    A case with multiple judgment types on that date is neither an eviction nor a dismissal.
    """
    return cases.join(
        summarize_judgments(judgments, rules), "case_code", "left"
    ).withColumns(
        {
            "judgment": coalesce("judgment", lit(NO_JUDGMENT)),
            "judgment_general": to_flag(is_one_of("judgment", rules.general_judgments)),
            "judgment_dismissal": to_flag(
                matches("judgment", rules.dismissal_pattern, ignore_case=False)
            ),
            "judgment_creates_lien": null_to_zero("judgment_creates_lien"),
        }
    )


def with_status_flags(outcomes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``open``, ``pending`` and ``closed`` to the result of :func:`with_outcome`.

    A case marked closed by the court counts as pending until it has an eviction, dismissal or lien
    judgment. If the status is null, ``open`` and ``closed`` are null.
    """
    undecided = (
        greatest("judgment_general", "judgment_dismissal", "judgment_creates_lien") == 0
    )
    pending = matches("status", rules.pending_pattern, ignore_case=False) & undecided
    return outcomes.withColumns(
        {
            "open": to_flag(col("status") == OPEN_STATUS),
            "pending": to_flag(pending),
            "closed": to_flag((col("status") == CLOSED_STATUS) & ~pending),
        }
    )


def with_evidence(
    outcomes: DataFrame, events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``fa``, ``sa``, ``writ`` and ``default`` to the result of :func:`with_outcome`."""
    return outcomes.join(
        summarize_events(events, rules), "case_code", "left"
    ).withColumns(_evidence_flag_columns())


def compute_evidence_flags(
    events: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lien, first appearance, agreement, writ and default flags.

    Returns one row for each case that has an event or a judgment.
    """
    judgment_summary = summarize_judgments(judgments, rules)
    joined = summarize_events(events, rules).join(judgment_summary, "case_code", "full")
    flag_columns = [
        column.alias(name) for name, column in _evidence_flag_columns().items()
    ]
    return joined.select(
        "case_code", null_to_zero("judgment_creates_lien"), *flag_columns
    )


def get_evidence_rows(
    events: DataFrame, judgments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the source events and judgments for each case's labels, one row per ``flag`` they set.

    ``flag`` names a column of the flat file; for ``judgment`` the rows are the final judgments.
    ``entry`` is the row's title or type, and ``detail`` is its result or decision.
    """

    def explode_flags(
        df: DataFrame, table: str, entry_col: str, detail_col: str, **conditions: Column
    ) -> DataFrame:
        matched_flags = array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
        return df.withColumn("flag", explode(matched_flags)).selectExpr(
            "case_code",
            "flag",
            f"'{table}' AS table_name",
            "case_year",
            "id",
            "date",
            f"{entry_col} AS entry",
            f"{detail_col} AS detail",
        )

    final_dates = summarize_judgments(judgments, rules).select("case_code", "max_date")
    judgment_evidence = explode_flags(
        spread_join(judgments, final_dates, ["case_code"]),
        "judgments",
        "case_type",
        "decision",
        judgment=is_effective(rules) & (parse_date("date") == col("max_date")),
        judgment_creates_lien=creates_lien(rules),
        sa=is_stipulated(rules),
        default=is_default_judgment(rules),
    )
    event_evidence = explode_flags(
        events.dropna(subset="case_code"),
        "case_events",
        "title",
        "result",
        fa=is_first_appearance(rules),
        sa=is_agreement_event(rules),
        writ=mentions_writ(rules),
        default=is_failure_to_appear(rules),
    )
    return judgment_evidence.union(event_evidence)


def _distinct_case_codes(tables: Sequence[DataFrame]) -> DataFrame:
    return union_all(table.select("case_code") for table in tables).dropna().distinct()


def _evidence_flag_columns() -> dict[str, Column]:
    return {
        "fa": zeroifnull("fa"),
        "sa": greatest("stipulated_event", "stipulated_judgment", lit(0)),
        "writ": zeroifnull("writ"),
        "default": greatest("default_event", "default_judgment", lit(0)),
    }
