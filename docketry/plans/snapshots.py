"""Jobs that select, restore, compare and roll back historical scrapes and exports."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when

from docketry.functions.dates import date_label
from docketry.operators import history, search, snapshots
from docketry.operators.rows import ROW_ORDER, union_all
from docketry.plans import defaults
from docketry.schemas import STORED_TABLES
from docketry.scrapes import Scrape
from docketry.sources import filesystem
from docketry.sources.archive import SnapshotArchive
from docketry.sources.exports import (
    Export,
    check_records,
    export_folder,
    export_from_records,
    is_withdrawn,
    read_export,
    withdraw_export,
)
from docketry.sources.ledger import RunLedger
from docketry.sources.tables import (
    read_table,
    read_tables,
    replace_partitions,
    require_distinct_dirs,
    table_path,
    write_table,
    write_tables,
)
from docketry.workspace import MaterializeFn, materialize, new_scratch_dir

_log = logging.getLogger(__name__)


def read_last_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse an export's stored CSV records into five typed tables and a quarantine table.

    Returns every record with its validation result and, if accepted, its parsed fields.
    """
    out_dir = out_dir or new_scratch_dir(spark, "read_last_export")
    require_distinct_dirs(spark, data_dir, out_dir)
    validated_df = materialize(
        check_records(read_table(spark, data_dir, "last_export")), "records"
    )
    export = export_from_records(validated_df)
    write_tables(spark, {**export.tables, "rejected_records": export.rejected}, out_dir)
    return validated_df.drop("csv_text")


def load_previous_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    previous_run: date,
    keep: MaterializeFn = materialize,
) -> Export:
    """Load the export written under ``out_dir`` on ``previous_run``.

    The first run has no previous export and bootstraps from the ``last_export`` table. If earlier
    exports exist but the requested one does not, raises ``FileNotFoundError``: the date is wrong,
    and continuing would permanently lose cases. A withdrawn export is also rejected.
    """
    export_labels = filesystem.find(spark, f"{out_dir}/exports", "[0-9]*")
    if date_label(previous_run) in export_labels:
        return read_export(
            spark, export_folder(f"{out_dir}/exports", previous_run), keep
        )
    if any(label < date_label(previous_run) for label in export_labels):
        raise FileNotFoundError(
            f"no export of {previous_run}; there are {', '.join(export_labels)}"
        )
    validated_df = check_records(read_table(spark, data_dir, "last_export"))
    return export_from_records(keep(validated_df, "records"))


def carry_forward_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: date = defaults.PREVIOUS_RUN,
) -> DataFrame:
    """Write the five case tables, restoring missing cases from the previous export.

    Returns the row count per table and case, and whether the rows were carried forward.
    """
    out_dir = out_dir or new_scratch_dir(spark, "carry_forward_tables")
    require_distinct_dirs(spark, data_dir, out_dir)
    previous_export = load_previous_export(spark, data_dir, out_dir, previous_run)
    tables = snapshots.consolidate(
        spark, read_tables(spark, data_dir), previous_export.tables
    )
    written_tables = write_tables(
        spark, {**tables, "rejected_records": previous_export.rejected}, out_dir
    )
    combined_df = union_all(
        written_tables[name].select(
            lit(name).alias("table_name"), "case_code", "carried"
        )
        for name in tables
    )
    return combined_df.groupBy("table_name", "case_code").agg(
        count("*").alias("n_rows"), bool_or("carried").alias("carried")
    )


def carry_forward_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the overviews that each past run would have exported, and return their row counts.

    This backfill from the archived scrapes shows what was published on a given date and how much
    of it was carried forward rather than newly scraped.
    """
    path = table_path(
        out_dir or new_scratch_dir(spark, "carry_forward_replay"), "replayed_exports"
    )
    exports_df = history.replay_exports(_read_history(spark, data_dir))
    replace_partitions(spark, {path: exports_df}, "run_date")
    return history.summarize_exports(spark.read.schema(exports_df.schema).parquet(path))


def select_snapshots(
    spark: SparkSession,
    data_dir: str,
    scrapes: tuple[Scrape, ...] = defaults.ARCHIVED_SCRAPES,
) -> DataFrame:
    """Return the overviews of ``scrapes``, ranked in the given order, and log empty scrapes.

    Past years are scraped less often than the current year, so each has its own snapshot date.
    """
    history_df = _read_history(spark, data_dir)
    report_empty_scrapes(history_df, scrapes)
    return snapshots.select_scrapes(history_df, scrapes).drop(ROW_ORDER)


def report_empty_scrapes(history_df: DataFrame, scrapes: tuple[Scrape, ...]) -> None:
    """Log a warning for each scrape with no rows, which usually indicates a mistyped date."""
    for scrape in snapshots.empty_scrapes(history_df, scrapes):
        _log.warning("the scrape of case year %d on %s has no rows", *scrape)


def archive_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_year: int = defaults.CURRENT_YEAR,
    run_date: date = defaults.RUN_DATE,
    earlier_years_scraped: date = defaults.EARLIER_YEARS_SCRAPED,
    only_year: int | None = None,
) -> DataFrame:
    """Archive the six tables, optionally for a single year, and return the snapshot inventory.

    Unlike the CSV export, the archive preserves all types and values. The snapshot date is the run
    date for the current year and the last scrape date for other years. A rerun overwrites only
    those partitions.
    """
    archive = SnapshotArchive.under(
        spark, out_dir or new_scratch_dir(spark, "archive_tables")
    )
    tables = read_tables(spark, data_dir, STORED_TABLES)
    if only_year is not None:
        year_filter = col("case_year") == only_year
        tables = {name: df.filter(year_filter) for name, df in tables.items()}
    snapshot_date_col = when(col("case_year") == current_year, run_date).otherwise(
        earlier_years_scraped
    )
    archive.add(
        {
            name: df.withColumn("snapshot_date", snapshot_date_col)
            for name, df in tables.items()
        }
    )
    return snapshots.snapshot_inventory(archive.read("case_overviews"))


def rollback_last_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    case_year: int = defaults.CURRENT_YEAR,
    snapshot_date: date = defaults.PREVIOUS_RUN,
    cascade: bool = False,
) -> DataFrame:
    """Roll back a scrape and the exports built from it, and return the remaining snapshots.

    With ``cascade``, downstream exports that restored cases from them are also withdrawn. If
    ``out_dir`` has no archive yet, one is first built from the ``overview_history`` table. See
    :func:`undo_run` for how files are handled.
    """
    out_dir = out_dir or new_scratch_dir(spark, "rollback_last_run")
    archive = SnapshotArchive.under(spark, out_dir)
    scrape = Scrape(case_year, snapshot_date)
    file_tracker = filesystem.CreatedFileTracker(spark)
    if not filesystem.find(spark, archive.root, "case_overviews/case_year=*"):
        with file_tracker.noting(archive.root, f"*/{scrape.folder}/*"):
            archive.add({"case_overviews": _read_history(spark, data_dir)})
    undo_run(spark, out_dir, scrape, file_tracker, cascade)
    return snapshots.snapshot_inventory(archive.read("case_overviews"))


def undo_run(
    spark: SparkSession,
    out_dir: str,
    scrape: Scrape,
    own: filesystem.CreatedFileTracker | None = None,
    cascade: bool = False,
) -> None:
    """Withdraw a scrape's snapshot and the exports whose manifests reference it.

    An export without a manifest is assumed to come from the scrapes archived on its run date.
    Downstream exports that restored cases from a withdrawn export are logged, or also withdrawn if
    ``cascade`` is set.

    Exports are withdrawn before the snapshot, newest first, so an interruption cannot cause bad
    data to be carried forward. Only files created by this job, tracked in ``own``, are deleted.
    Other files are marked as withdrawn and their directories are logged for manual cleanup.

    Rolling back a missing or already withdrawn run is a no-op. A partially written run is rolled
    back like any other, and a rolled-back run can be republished.
    """
    archive = SnapshotArchive.under(spark, out_dir)
    ledger = RunLedger(spark, out_dir)
    runs = ledger.sources_of(scrape, archive.holds(scrape))
    for downstream_run in ledger.heirs(runs):
        if cascade:
            runs.append(downstream_run)
        elif not is_withdrawn(spark, downstream_run.folder):
            _log.warning(
                "may carry cases of the withdrawn scrape: %s", downstream_run.folder
            )

    for run in reversed(runs):
        withdraw_export(spark, run.folder)
    archive.withdraw(scrape)
    if own:
        own.remove()
    cleanup_locations = [(run.folder, "*") for run in runs] + [
        (archive.root, f"*/{scrape.folder}")
    ]
    for root, dir_glob in cleanup_locations:
        if filesystem.find(spark, root, f"{dir_glob}/part-*"):
            _log.warning("withdrawn, but left for you to erase: %s/%s", root, dir_glob)


def vanished_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases present in earlier scrapes but missing from the current one.

    Each row has the case's last known state and the number of scrapes since it was last seen. A
    long absence suggests that the court sealed the case rather than that the crawler missed it.
    """
    overviews_df = read_table(spark, data_dir, "case_overviews")
    return history.find_vanished_cases(_read_history(spark, data_dir), overviews_df)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases added, removed and changed between consecutive scrapes.

    The court shows only a case's current state, so this change log is the only record of
    corrections. Each change lists the fields that differ.
    """
    return history.build_change_log(_read_history(spark, data_dir))


def case_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each case's status history as validity periods (SCD Type 2).

    Each period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which supports
    point-in-time status lookups.
    """
    periods_df = history.build_status_periods(_read_history(spark, data_dir))
    return write_table(
        periods_df,
        out_dir or new_scratch_dir(spark, "case_status_history"),
        "status_history",
    )


def scrape_coverage_gaps(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Find searches that failed silently, returning less than ``share`` of their earlier cases.

    A failed search looks the same as an empty one. Cases rarely disappear in bulk, however, so a
    sharp drop for one court and filing window indicates a failure.
    """
    return history.find_coverage_gaps(_read_history(spark, data_dir), share).drop(
        "n_later"
    )


def searches_to_repeat(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Return the portal form fields for searches that failed in each year's latest scrape."""
    gaps_df = history.find_coverage_gaps(_read_history(spark, data_dir), share).filter(
        "n_later = 0"
    )
    return search.with_search_form_fields(gaps_df).selectExpr(
        "case_number",
        "location",
        "filed_from",
        "filed_until",
        "n_best_before - n_cases AS n_missing",
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "overview_history")
