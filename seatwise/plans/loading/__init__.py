"""Queries for loading, exporting and maintaining the warehouse."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.jobs import cycles, feeds, layout, reporting
from seatwise.operators import calendar, metering
from seatwise.plans.working_copy import ensure_working_copy
from seatwise.session import run_concurrently
from seatwise.sources import rulebook
from seatwise.sources.schemas import STAGED_NAMES, SURROGATE_KEYS, USAGE_COLUMNS
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.store import Release
from seatwise.sources.tables import Tables, read_staged, read_table

log = logging.getLogger(__name__)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the loader: log the price test and revenue base, and return the overview."""
    summary = reporting.summarise(Tables.from_folder(spark, folder))
    overview_df = summary.pop("overview")
    tier_summaries = run_concurrently(spark, *[df.collect for df in summary.values()])
    for title, rows in zip(summary, tier_summaries):
        log.info("%s: %s", title, [row.asDict() for row in rows])
    return overview_df


def trim_usage_after_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out usage snapshots recorded after their account churned."""
    tables = Tables.from_folder(spark, folder)
    return metering.trim_after_churn(tables.usage_snapshots, tables.accounts)


def usage_snapshot_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge meter readings into the usage table as month-end snapshots, and return the table."""
    warehouse = ensure_working_copy(
        spark, folder, target, "accounts", "usage_snapshots"
    )
    release = feeds.merge_readings(
        spark, warehouse, read_table(spark, folder, "meter_readings")
    )
    return release.read("usage_snapshots").select(*USAGE_COLUMNS, "origin")


def month_end_close(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the CRM and meter feeds to the warehouse and return each month's MRR restatement."""
    return feeds.close_month(
        spark,
        ensure_working_copy(spark, folder, target, *layout.WAREHOUSE),
        read_table(spark, folder, "deal_changes"),
        read_table(spark, folder, "meter_readings"),
    )


def closed_loop_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill the monthly cycles, refresh the dashboard and return per-cycle metrics.

    Each cycle ingests the CRM and meter feeds and runs the usage sweep.
    """
    warehouse = ensure_working_copy(spark, folder, target, *layout.WAREHOUSE)
    feed_dfs = [
        read_table(spark, folder, name) for name in ("deal_changes", "meter_readings")
    ]
    start_date = Tables.from_folder(spark, folder).reporting_date
    metrics_df = cycles.backfill_cycles(spark, warehouse, start_date, *feed_dfs)
    reporting.refresh_dashboard(
        Tables(Release(spark, warehouse).read), f"{warehouse}/_dashboard"
    )
    return metrics_df


def rate_card_from_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate card for every rulebook revision."""
    return rulebook.get_rate_cards(read_table(spark, folder, "rule_books"))


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension with each day's deal and snapshot activity."""
    tables = Tables.from_folder(spark, folder)
    return calendar.build_calendar_activity(tables.deals, tables.usage_snapshots)
