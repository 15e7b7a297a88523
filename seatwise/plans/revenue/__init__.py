"""Recurring revenue over time: movements, cohorts, retention and renewals."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.measures import reports
from seatwise.operators import cohorts, customer_counts, journeys, renewals
from seatwise.sources.tables import Tables, read_table


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly MRR movements and retention for each signup cohort."""
    return cohorts.cohort_retention(Tables.from_folder(spark, folder))


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's MRR and MRR movements for every month since signup."""
    return cohorts.mrr_movements(Tables.from_folder(spark, folder))


def mrr_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return MRR, ARR and the paying customer count at each month end."""
    return reports.mrr_trend(Tables.from_folder(spark, folder))


def mrr_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's MRR change into new, expansion, contraction and churn."""
    return reports.mrr_waterfall(Tables.from_folder(spark, folder))


def recurring_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return MRR and its movements by quarter and contract tier."""
    return reports.mrr_by_tier_and_quarter(Tables.from_folder(spark, folder))


def retention_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year retention by month and region."""
    return reports.retention_by_month_and_region(Tables.from_folder(spark, folder))


def daily_active_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals of live contracts, seats, MRR and customers."""
    return reports.daily_balances(Tables.from_folder(spark, folder))


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate month-end paying customer counts for every combination of region and tier."""
    return customer_counts.estimate_active_customers(Tables.from_folder(spark, folder))


def renewal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract value due for renewal each month and the amount renewed."""
    return renewals.compute_renewal_outcomes(Tables.from_folder(spark, folder))


def renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each contract's renewal chain to its root and compute the seat price drift."""
    return renewals.build_renewal_chains(read_table(spark, folder, "deals"))


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Track customer migration from the initial tier to the tiers held in each month."""
    return journeys.compute_tier_migration(Tables.from_folder(spark, folder))
