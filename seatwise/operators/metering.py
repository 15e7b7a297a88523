"""Turn raw meter readings into month-end usage snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.columns import any_of, first_matching_label
from seatwise.operators.constraints import has_failed_check
from seatwise.operators.screening import (
    is_valid,
    origin_after_upsert,
    reject_unknown_accounts,
)
from seatwise.sources.schemas import USAGE_MEASURES

SNAPSHOT_KEY = ("account_id", "recorded_date")


def validate_readings(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate readings by ``reading_id`` and add a validation ``outcome`` column."""
    outcome = first_matching_label(
        {
            "missing_value": any_of(map(F.isnull, ["account_id", *USAGE_MEASURES])),
            "failed_check": has_failed_check("usage_snapshots"),
        },
        otherwise="valid",
    )
    validated = readings.dropDuplicates(["reading_id"]).withColumn("outcome", outcome)
    return reject_unknown_accounts(validated, readings, accounts, "reading_id")


def valid_readings(validated: DataFrame) -> DataFrame:
    """Return the readings that passed validation."""
    return validated.where(is_valid()).drop("outcome")


def rejected_readings(validated: DataFrame) -> DataFrame:
    """Return the readings that failed validation."""
    return validated.where(~is_valid())


def to_snapshots(readings: DataFrame) -> DataFrame:
    """Convert each valid reading to a partial snapshot dated to the end of its month."""
    return readings.select(
        "account_id",
        F.last_day(F.col("read_at").cast("date")).alias("recorded_date"),
        *USAGE_MEASURES,
        F.lit(1).cast("bigint").alias("readings"),
        F.col("read_at").alias("last_read_at"),
        F.col("reading_id").alias("last_reading_id"),
    )


def merge_snapshots(partial_snapshots: DataFrame) -> DataFrame:
    """Merge snapshots of disjoint sets of readings into one per account and month.

    API calls are additive and are summed. Seats and storage are point-in-time measures and come
    from the latest reading.
    """
    latest = F.max(
        F.struct("last_read_at", "last_reading_id", "active_seats", "storage_gb")
    )
    return partial_snapshots.groupBy(*SNAPSHOT_KEY).agg(
        latest["active_seats"].alias("active_seats"),
        F.sum("api_calls_count").alias("api_calls_count"),
        latest["storage_gb"].alias("storage_gb"),
        F.sum("readings").alias("readings"),
        latest["last_read_at"].alias("last_read_at"),
        latest["last_reading_id"].alias("last_reading_id"),
    )


def to_usage_table(usage: DataFrame) -> DataFrame:
    """Add the warehouse ``origin`` column, marking loaded snapshots as unmodified (``kept``)."""
    return usage.withColumn("origin", F.lit("kept"))


def build_usage_updates(target: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build the rows to upsert into the target usage table from new snapshots."""
    existing = target.select(*SNAPSHOT_KEY, "metric_id", "origin")
    return (
        snapshots.join(existing, list(SNAPSHOT_KEY), "left")
        .withColumn("origin", origin_after_upsert(F.col("origin")))
        .select(*target.columns)
    )


def trim_after_churn(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop snapshots recorded after their account's churn date."""
    churned = accounts.dropna(subset="churn_date").select(
        F.col("account_id").alias("churned_account"), "churn_date"
    )
    is_after_churn = (F.col("account_id") == F.col("churned_account")) & (
        F.col("recorded_date") > F.col("churn_date")
    )
    return usage.join(churned, is_after_churn, "left_anti")
