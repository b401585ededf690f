"""Roll back a scrape and rebuild the downstream runs that carried its cases forward."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from docketry.operators.snapshots import consolidate, select_scrapes
from docketry.plans.snapshots import undo_run
from docketry.schemas import CASE_TABLES, SCHEMAS
from docketry.scrapes import Scrape
from docketry.sources import exports, filesystem
from docketry.sources.archive import SnapshotArchive
from docketry.sources.exports import Export
from docketry.sources.ledger import Run, RunLedger
from docketry.sources.manifests import Manifest

_log = logging.getLogger(__name__)


def repair_runs(
    spark: SparkSession,
    out_dir: str,
    scrape: Scrape,
    load_export: Callable[[date], Export],
    publish_export: Callable[[Export, Manifest, date], object],
) -> list[date]:
    """Roll back a scrape, rebuild the downstream runs without it, and return their dates.

    Each run is rebuilt from the archive and restores missing cases from its nearest ancestor
    export that is not withdrawn, read with ``load_export``. Runs that had a flat file are passed
    to ``publish_export``; for the others, only the case tables are written.

    If an active downstream run cannot be rebuilt from the archive, raises ``ValueError`` before
    changing anything. Otherwise, all affected runs are withdrawn first and each is reinstated once
    rewritten. This keeps runs from restoring from an invalid export during the repair, and lets
    the same call resume after an interruption. Runs withdrawn by an earlier cascading rollback
    are also rebuilt.
    """
    archive = SnapshotArchive.under(spark, out_dir)
    ledger = RunLedger(spark, out_dir)

    def can_rebuild(run: Run) -> bool:
        source_scrapes = run.manifest.stack if run.manifest else ()
        return bool(source_scrapes) and all(map(archive.holds, source_scrapes))

    for downstream_run in ledger.heirs(
        ledger.sources_of(scrape, archive.holds(scrape))
    ):
        if not can_rebuild(downstream_run):
            if not exports.is_withdrawn(spark, downstream_run.folder):
                raise ValueError(
                    f"the archive lacks rows that {downstream_run.folder} was made from"
                )
            _log.warning(
                "cannot be made again, and stays withdrawn: %s", downstream_run.folder
            )
    undo_run(spark, out_dir, scrape, cascade=True)

    withdrawn_runs = (
        run for run in ledger.runs if exports.is_withdrawn(spark, run.folder)
    )
    runs_to_rebuild = list(filter(can_rebuild, withdrawn_runs))
    for run in runs_to_rebuild:
        source_scrapes, previous_run = run.manifest.stack, ledger.sound_ancestor(run)
        previous_export = (
            load_export(previous_run) if previous_run else _empty_export(spark)
        )
        source_tables = {
            name: select_scrapes(archive.read(name), source_scrapes)
            for name in CASE_TABLES
        }
        tables = consolidate(spark, source_tables, previous_export.tables)
        manifest = Manifest.from_archive(*source_scrapes, restored_from=previous_run)
        if filesystem.find(spark, run.folder, "flat_file*"):
            publish_export(
                Export(tables, previous_export.rejected), manifest, run.run_date
            )
        else:
            with exports.exporting(spark, run.folder, manifest):
                exports.write_export(spark, tables, run.folder)
    return [run.run_date for run in runs_to_rebuild]


def _empty_export(spark: SparkSession) -> Export:
    empty_df = spark.createDataFrame([], SCHEMAS["last_export"]).limit(0)
    return exports.export_from_records(exports.check_records(empty_df))
