"""Change tracking across scrape snapshots.

The input is the overviews from all archived scrapes. It has at most one row per case and scrape,
so the size of a per-case window partition is bounded by the number of scrapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    split,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from docketry.functions.dates import parse_date, search_window_start
from docketry.operators.rows import with_known
from docketry.operators.skew import broadcast_if_small
from docketry.rules import OPEN_STATUS
from docketry.schemas import OVERVIEW_FIELDS
from docketry.scrapes import SNAPSHOT_COLUMNS


def build_scrape_calendar(history: DataFrame) -> DataFrame:
    """Return each scrape's previous date, next date and count of later scrapes in its case year."""
    year_window = Window.partitionBy("case_year").orderBy("snapshot_date")
    return broadcast_if_small(
        history.select(*SNAPSHOT_COLUMNS)
        .distinct()
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(year_window),
                "next_date": lead("snapshot_date").over(year_window),
                "n_later": count("*").over(
                    year_window.rowsBetween(1, Window.unboundedFollowing)
                ),
            }
        )
    )


def find_vanished_cases(history: DataFrame, overviews: DataFrame) -> DataFrame:
    """Return the last known state of previously scraped cases missing from the current overviews.

    ``n_missed`` counts the archived scrapes of the case's year since it was last seen.
    """
    snapshot = struct("snapshot_date", "case_year", "status", "location")
    return (
        history.join(overviews, "case_code", "left_anti")
        .groupBy("case_code")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            count("*").alias("n_sightings"),
            F.max(snapshot).alias("last"),
        )
        .select("case_code", "first_seen", "n_sightings", "last.*")
        .join(build_scrape_calendar(history), list(SNAPSHOT_COLUMNS))
        .select(
            "case_code",
            "case_year",
            "first_seen",
            col("snapshot_date").alias("last_seen"),
            "n_sightings",
            col("n_later").alias("n_missed"),
            "status",
            "location",
        )
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return the cases added, removed or changed between consecutive scrapes of each case year.

    Rows are compared using lag and lead over one window instead of a self-join between scrapes.
    A row produces an addition or change if it differs from the previous scrape, and a removal if
    the case is missing from the next scrape.
    """
    case_window = Window.partitionBy("case_code", "case_year").orderBy("snapshot_date")
    changed_fields_sql = ", ".join(
        f"if(before.{name} <=> {name}, NULL, '{name}')" for name in OVERVIEW_FIELDS
    )
    snapshots = history.join(
        build_scrape_calendar(history), list(SNAPSHOT_COLUMNS)
    ).withColumns(
        {
            "before": lag(struct("snapshot_date", *OVERVIEW_FIELDS)).over(case_window),
            "seen_next": lead("snapshot_date").over(case_window),
        }
    )
    added_or_changed_sql = """
        CASE
            WHEN NOT previous_date <=> before.snapshot_date
                THEN struct(snapshot_date, previous_date, 'added' AS change,
                            array() AS changed_fields, NULL AS old_status, status AS new_status)
            WHEN previous_date IS NOT NULL AND size(changed_fields) > 0
                THEN struct(snapshot_date, previous_date, 'changed' AS change,
                            changed_fields, before.status AS old_status, status AS new_status)
        END
    """
    removed_sql = """
        CASE WHEN NOT next_date <=> seen_next
            THEN named_struct('snapshot_date', next_date, 'previous_date', snapshot_date,
                              'change', 'removed', 'changed_fields', array(),
                              'old_status', status, 'new_status', NULL)
        END
    """
    return (
        snapshots.withColumn(
            "changed_fields", expr(f"array_compact(array({changed_fields_sql}))")
        )
        .selectExpr(
            "case_year",
            "case_code",
            f"inline(array({added_or_changed_sql}, {removed_sql}))",
        )
        .dropna(subset="change")
        .select(
            "case_year",
            "snapshot_date",
            "case_code",
            "previous_date",
            "change",
            "changed_fields",
            "old_status",
            "new_status",
        )
    )


def build_status_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each case's status, with an exclusive ``valid_to``.

    A scrape that is missing the case does not end a period. All steps share one shuffle.
    """
    case_window = Window.partitionBy("case_code", "case_year")
    by_date = case_window.orderBy("snapshot_date")
    by_version = case_window.orderBy("version")
    status = struct("status")
    starts_period = ~status.eqNullSafe(lag(status).over(by_date))
    return (
        history.withColumn("starts_period", starts_period)
        .withColumn("version", count_if("starts_period").over(by_date).cast("int"))
        .groupBy("case_code", "case_year", "version", "status")
        .agg(
            F.min("snapshot_date").alias("valid_from"), count("*").alias("n_sightings")
        )
        .withColumn("valid_to", lead("valid_from").over(by_version))
        .select(
            "case_code",
            "case_year",
            "version",
            "status",
            "valid_from",
            "valid_to",
            "n_sightings",
            isnull("valid_to").alias("is_current"),
        )
    )


def find_coverage_gaps(history: DataFrame, min_coverage: float) -> DataFrame:
    """Return searches whose case count is below ``min_coverage`` times their previous maximum.

    A search is identified by case year, court and 15-day filing window. A search with no results
    has no rows, so each search is first expanded to all scrapes of its year. ``n_later`` counts
    the later scrapes of that year.
    """
    search_keys = ["case_year", "location", "window_start"]
    window_start = search_window_start("filed", trunc("filed", "year")).alias(
        "window_start"
    )
    search_counts = (
        with_known(history.dropna(subset="location"), "filed", parse_date("date"))
        .groupBy("case_year", "location", window_start, "snapshot_date")
        .count()
        .groupBy(*search_keys)
        .agg(
            map_from_entries(collect_list(struct("snapshot_date", "count"))).alias(
                "found"
            )
        )
    )
    by_date = Window.partitionBy(*search_keys).orderBy("snapshot_date")
    previous_max = F.max("n_cases").over(
        by_date.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        search_counts.join(build_scrape_calendar(history), "case_year")
        .withColumn("n_cases", zeroifnull(try_element_at("found", "snapshot_date")))
        .withColumn("n_best_before", previous_max)
        .filter(col("n_cases") < col("n_best_before") * min_coverage)
        .select(
            *SNAPSHOT_COLUMNS,
            "location",
            "window_start",
            "n_cases",
            "n_best_before",
            "n_later",
        )
    )


def replay_exports(history: DataFrame) -> DataFrame:
    """Reconstruct the rows each past run would have exported, with ``run_date`` and ``carried``.

    There is one run per scrape date. It exports each year's latest scrape and carries forward any
    cases from the previous export that those scrapes lack. Runs need not be replayed sequentially:
    a row is fresh until its year is scraped again, then carried forward until its case reappears,
    so one window per case gives the full range of runs for each row.
    """
    calendar = build_scrape_calendar(history)
    (scrape_dates,) = calendar.agg(sort_array(collect_set("snapshot_date"))).first()
    run_dates = split(lit(",".join(map(str, scrape_dates))), ",").try_cast(
        "array<date>"
    )
    sentinel_run = lit(len(scrape_dates) + 1)
    run_ranges = calendar.select(
        *SNAPSHOT_COLUMNS,
        array_position(run_dates, col("snapshot_date")).alias("fresh_from"),
        coalesce(array_position(run_dates, col("next_date")), sentinel_run).alias(
            "stale_from"
        ),
    )
    by_expiry_desc = Window.partitionBy("case_code").orderBy(desc("stale_from"))
    next_fresh_run = F.min("fresh_from").over(
        by_expiry_desc.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.join(run_ranges, list(SNAPSHOT_COLUMNS))
        .withColumn(
            "gone_from", greatest("stale_from", coalesce(next_fresh_run, sentinel_run))
        )
        .withColumn("run", explode(sequence("fresh_from", col("gone_from") - 1)))
        .select(
            *history.columns,
            (col("run") >= col("stale_from")).alias("carried"),
            element_at(run_dates, col("run").cast("int")).alias("run_date"),
        )
    )


def summarize_exports(exports: DataFrame) -> DataFrame:
    """Count fresh, carried and open rows per run and case year, with the oldest carried date."""
    is_carried = col("carried")
    return exports.groupBy("run_date", "case_year").agg(
        count_if(~is_carried).alias("n_fresh"),
        count_if(is_carried).alias("n_carried"),
        count_if(col("status") == OPEN_STATUS).alias("n_open"),
        F.min(when(is_carried, col("snapshot_date"))).alias("oldest_carried"),
    )
