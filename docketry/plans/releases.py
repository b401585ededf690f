"""Jobs that produce data releases for external consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from docketry.analytics.releases import (
    GENERALIZATION_LEVELS,
    anonymize_cases,
    find_default_evictions,
    find_unrepresented_tenants,
)
from docketry.functions.dates import date_label
from docketry.operators.cases import with_evidence
from docketry.operators.history import find_vanished_cases
from docketry.operators.redaction import (
    redact_cases,
    count_rows_per_case,
    find_sealed_cases,
)
from docketry.operators.skew import spread_join
from docketry.operators.snapshots import consolidate
from docketry.plans import defaults
from docketry.plans.inputs import InputTables
from docketry.plans.publishing import publish_export, require_earlier
from docketry.plans.snapshots import load_previous_export
from docketry.rules import DEFAULT_RULES, Rules
from docketry.scrapes import Scrape
from docketry.sources.csv_files import write_csv, write_plain_csv, write_report
from docketry.sources.exports import Export, export_folder
from docketry.sources.manifests import Manifest
from docketry.sources.tables import read_table, read_tables, write_table
from docketry.workspace import materialize, new_scratch_dir

_REDACTED_OUTPUT_COLUMNS = (
    "case_code",
    "sealed",
    "case_name",
    "date",
    "status",
    "location",
    "plaintiff_name",
    "defendant_names",
    "defendant_addr",
    "agent_name",
    "tenant_lawyer",
    "landlord_lawyer",
    "judgment",
    "default",
    "writ",
)


def tenant_outreach_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the weekly legal aid mailing list of unrepresented tenants with an upcoming hearing.

    Each row includes the address, court and next court date. The file name includes the run date.
    """
    out_dir = out_dir or new_scratch_dir(spark, "tenant_outreach_list")
    inputs = InputTables(spark, data_dir)
    tables = inputs.cases, inputs.parties, inputs.lawyers, inputs.events
    unrepresented = find_unrepresented_tenants(*tables, run_date, rules)
    path = f"{out_dir}/outreach/tenants_{date_label(run_date)}.csv"
    return write_csv(unrepresented, path, "hearing_date", "case_code", "tenant_key")


def default_eviction_audit(
    spark: SparkSession,
    data_dir: str,
    min_notice_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Audit default evictions for missing, failed or late service on the docket.

    A tenant who was not notified in time could not appear, so legal aid can move to set the
    judgment aside. ``finding`` is the strongest ground for doing so, or ``none``.
    """
    inputs = InputTables(spark, data_dir, rules)
    flagged_cases = with_evidence(inputs.outcomes, inputs.events, rules)
    return find_default_evictions(flagged_cases, inputs.events, min_notice_days, rules)


def redact_sealed_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    previous_run: date = defaults.PREVIOUS_RUN,
    min_missed: int = 1,
    current_year: int = defaults.CURRENT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the weekly export with names and addresses redacted for presumably sealed cases.

    The weekly run would otherwise carry them forward indefinitely. A case is considered sealed once
    it is missing from ``min_missed`` archived scrapes and from every stored table. Its rows are
    retained, so reports are unaffected. This export replaces the ``weekly_refresh`` export as the
    one that next week's run restores from; earlier exports are not redacted. Returns the flat
    file's party-related columns with a ``sealed`` flag.
    """
    require_earlier(previous_run, run_date)
    out_dir = out_dir or new_scratch_dir(spark, "redact_sealed_cases")
    stored = read_tables(spark, data_dir)
    previous = load_previous_export(spark, data_dir, out_dir, previous_run)
    missing_cases = find_vanished_cases(
        read_table(spark, data_dir, "overview_history"), stored["case_overviews"]
    )
    sealed = materialize(find_sealed_cases(missing_cases, stored, min_missed), "sealed")

    # Sealed cases have no stored rows, so only carried-forward rows need to be joined to them.
    tables = consolidate(spark, stored, previous.tables)
    carried_forward = {name: df.filter("carried") for name, df in tables.items()}
    redacted = {
        name: tables[name].filter("NOT carried").unionByName(df)
        for name, df in redact_cases(carried_forward, sealed).items()
    }
    manifest = Manifest.of(Scrape(current_year, run_date), restored_from=previous_run)
    flat_df = publish_export(
        Export(redacted, previous.rejected), manifest, out_dir, run_date, rules
    )
    log_dir = export_folder(f"{out_dir}/redactions", run_date)
    write_table(count_rows_per_case(carried_forward, sealed), log_dir, "sealed_cases")

    sealed_flags = sealed.withColumn("sealed", lit(True))
    flagged_cases = spread_join(
        flat_df.select("*", "_metadata.row_index"), sealed_flags, ["case_code"], "left"
    )
    return flagged_cases.fillna(False, "sealed").select(*_REDACTED_OUTPUT_COLUMNS)


def public_case_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_group: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish case outcomes without names or case numbers, and report how many were released.

    Where fewer than ``min_group`` cases share a location and period, they are generalized by
    dropping the ZIP code, then the month, then the court. Cases still below the threshold are
    suppressed. Rows are sorted by their published values, so the order does not leak case numbers.
    """
    public_dir = f"{out_dir or new_scratch_dir(spark, 'public_case_file')}/public"
    inputs = InputTables(spark, data_dir, rules)
    flagged_cases = with_evidence(
        inputs.represented(inputs.outcomes), inputs.events, rules
    )
    anonymized = materialize(
        anonymize_cases(flagged_cases, inputs.parties, min_group), "coarsened"
    )
    released = anonymized.dropna(subset="level")
    write_plain_csv(
        released.orderBy(*released.columns, "_metadata.row_index"),
        f"{public_dir}/cases.csv",
    )

    level_counts = [
        count_if(col("level") == n).alias(f"level_{n}")
        for n in range(len(GENERALIZATION_LEVELS))
    ]
    withheld_count = count_if(isnull("level")).alias("withheld")
    report = anonymized.agg(lit(1).alias("line"), *level_counts, withheld_count)
    write_report(report, f"{public_dir}/released_counts.csv", {})
    return released
