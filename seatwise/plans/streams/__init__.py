"""Backfills that replay an archived feed through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import layout
from seatwise.operators.governance import with_approval_routing
from seatwise.plans.working_copy import ensure_working_copy
from seatwise.session import run_concurrently
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.store import Release
from seatwise.sources.tables import Tables, read_table
from seatwise.streaming import deals, usage
from seatwise.streaming.feed import Feed, await_all_streams


def _replay_crm_polls(spark: SparkSession, folder: str) -> Feed:
    return Feed.replaying(spark, folder, "deal_changes", arrival="polled_at")


def deal_margin_guard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all changes through the margin guard and return the ledger with approval routing."""
    feed, warehouse = run_concurrently(
        spark,
        lambda: _replay_crm_polls(spark, folder),
        lambda: ensure_working_copy(spark, folder, None, "accounts", "tiers", "deals"),
    )
    await_all_streams(deals.start_margin_guard(feed, warehouse))
    return with_approval_routing(Release(spark, warehouse).read("deals")).select(
        "deal_id",
        "account_id",
        "contract_tier",
        "deal_stage",
        "realized_price",
        "win_probability",
        "contract_start_date",
        "contract_end_date",
        "discount_pct",
        "gross_margin_pct",
        "mrr",
        "approver",
        "escalate",
        "change_seq",
    )


def stream_change_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated deal versions with their delivery count and late-arrival status."""
    target = new_scratch_folder(spark, "landing")
    await_all_streams(
        deals.start_change_landing(_replay_crm_polls(spark, folder), target)
    )
    versions_df = Release(spark, target).read(deals.VERSIONS.name)
    return versions_df.select(
        "change_seq", "deal_id", "modified_at", "first_polled_at", "deliveries", "late"
    )


def stream_hourly_guard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes, rejections, approvals and escalations by hour of modification."""
    tables = Tables.from_folder(spark, folder)
    target = new_scratch_folder(spark, "guard-counts")
    await_all_streams(
        deals.start_guard_counts(_replay_crm_polls(spark, folder), tables, target)
    )
    return Release(spark, target).read(deals.HOURLY_COUNTS.name)


def stream_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all changes and return bookings and the weighted forecast by close month and tier."""
    tables = Tables.from_folder(spark, folder)
    target = new_scratch_folder(spark, "bookings")
    await_all_streams(
        deals.start_bookings(_replay_crm_polls(spark, folder), tables, target)
    )
    return Release(spark, target).read(deals.BOOKINGS.name)


def stream_usage_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's monthly usage snapshots from the stream of meter readings."""
    feed = Feed.replaying(spark, folder, "meter_readings", arrival="received_at")
    target = new_scratch_folder(spark, "monthly-usage")
    await_all_streams(
        usage.start_usage_snapshots(feed, read_table(spark, folder, "accounts"), target)
    )
    return (
        Release(spark, target).read(layout.MONTHLY_USAGE.name).drop("last_reading_id")
    )


def stream_capacity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert whenever an account is at capacity for two consecutive month ends."""
    feed = Feed.replaying(spark, folder, "usage_snapshots", arrival="recorded_date")
    target = new_scratch_folder(spark, "capacity-alerts")
    await_all_streams(
        usage.start_capacity_alerts(feed, Tables.from_folder(spark, folder), target)
    )
    return Release(spark, target).read(usage.ALERTS.name)
