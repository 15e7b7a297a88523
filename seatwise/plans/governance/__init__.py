"""Queries for deal economics, discount approval and batch processing of CRM changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.functions.columns import alias_columns
from seatwise.functions.deals import derive_deal_economics
from seatwise.jobs import feeds, layout
from seatwise.operators import changes, governance, history
from seatwise.plans.working_copy import ensure_working_copy
from seatwise.session import run_concurrently
from seatwise.sources.schemas import DEAL_COLUMNS
from seatwise.sources.scratch import materialise, new_scratch_folder
from seatwise.sources.tables import Tables, read_table


def _load_validated_changes(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.from_folder(spark, folder)
    raw_changes_df = read_table(spark, folder, "deal_changes")
    return changes.validate_changes(raw_changes_df, tables.accounts, tables.tiers)


def deal_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each deal's discount, margin, seat prices and monthly recurring revenue."""
    return read_table(spark, folder, "deals").select(
        "deal_id", *alias_columns(derive_deal_economics())
    )


def deal_approval_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each deal's approver and whether its margin requires escalation."""
    return governance.get_approval_routing(read_table(spark, folder, "deals"))


def rate_card_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find deals whose price deviates from their tier's rate card by more than 35%."""
    tables = Tables.from_folder(spark, folder)
    return governance.find_rate_card_outliers(tables.deals, tables.tiers)


def discount_governance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise discounts off list value by approval band, tier and price card."""
    return governance.summarise_discounts(read_table(spark, folder, "deals"))


def discount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate discount quantiles by tier and quarter."""
    return governance.estimate_discount_quantiles(read_table(spark, folder, "deals"))


def normalise_deal_changes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Split CRM changes into valid ledger rows and rejected rows, and return each outcome."""
    release = feeds.split_changes(
        Tables.from_folder(spark, folder),
        read_table(spark, folder, "deal_changes"),
        target or new_scratch_folder(spark, "changes"),
    )
    valid_df = release.read(feeds.VALID_CHANGES.name).withColumn(
        "outcome", F.lit("valid")
    )
    rejected_df = changes.normalise_changes(release.read(layout.REJECTED_CHANGES.name))
    return stack([valid_df, rejected_df]).select(
        "change_seq", "deal_id", "deal_stage", *changes.NORMALISED_COLUMNS, "outcome"
    )


def upsert_deals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert CRM changes into a stored deal ledger and return the updated ledger."""
    warehouse = ensure_working_copy(spark, folder, target, "accounts", "tiers", "deals")
    release = feeds.upsert_deals(
        spark, warehouse, read_table(spark, folder, "deal_changes")
    )
    return release.read("deals").select(
        *DEAL_COLUMNS, *derive_deal_economics(), "origin"
    )


def exception_log(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Log exceptions from the usage sweep and the margin guard, and return the exception log."""
    target = target or new_scratch_folder(spark, "exceptions")
    _, exceptions_df = run_concurrently(
        spark,
        lambda: feeds.publish_expansion_proposals(
            Tables.from_folder(spark, folder), target
        ),
        lambda: materialise(
            governance.build_guard_exceptions(_load_validated_changes(spark, folder))
        ),
    )
    return feeds.log_exceptions(spark, target, exceptions_df).read(
        layout.EXCEPTION_LOG.name
    )


def deal_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time intervals that each deal spent in each CRM stage."""
    return history.build_stage_history(_load_validated_changes(spark, folder))


def forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted forecast as of each month end, with those deals' eventual bookings."""
    return history.build_forecast_history(
        changes.valid_changes(_load_validated_changes(spark, folder))
    )
