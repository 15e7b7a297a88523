"""Constraint checks on a raw batch, and audits of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.measures.tie_out import reconcile_reports
from seatwise.operators import cohorts, constraints, renewals
from seatwise.sources.schemas import STAGED_NAMES
from seatwise.sources.tables import Tables, read_staged, read_with_defaults


def _find_failed_checks(
    spark: SparkSession, folder: str, table: str, *extra_cols: str
) -> DataFrame:
    staged_df = read_with_defaults(spark, folder, STAGED_NAMES[table])
    return constraints.find_failed_checks(staged_df, table).select(
        "row_id", "rule", *extra_cols
    )


def _with_staged_table_names(violations_df: DataFrame) -> DataFrame:
    return violations_df.replace(STAGED_NAMES, subset="table_name")


def check_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find check constraint violations in the raw accounts."""
    return _find_failed_checks(spark, folder, "accounts", "account_id")


def check_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Find check constraint violations in the raw rate card."""
    return _find_failed_checks(spark, folder, "tiers", "contract_tier")


def check_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw usage rows with a negative measure."""
    return _find_failed_checks(
        spark, folder, "usage_snapshots", "account_id", "recorded_date"
    )


def check_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Find check constraint violations in the raw deals."""
    return _find_failed_checks(spark, folder, "deals", "deal_id")


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing required values in the raw batch."""
    return _with_staged_table_names(
        constraints.find_missing_values(read_staged(spark, folder))
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw rows with duplicate values for a unique key."""
    return _with_staged_table_names(
        constraints.find_duplicate_keys(read_staged(spark, folder))
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw usage and deal rows whose foreign keys reference a missing account or tier."""
    return _with_staged_table_names(
        constraints.find_foreign_key_violations(read_staged(spark, folder))
    )


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the raw batch that violate each warehouse constraint."""
    return _with_staged_table_names(
        constraints.constraint_report(read_staged(spark, folder))
    )


def report_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the metrics shared by the reports and the dashboard, computing each both ways."""
    return reconcile_reports(Tables.from_folder(spark, folder))


def reconcile_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the MRR bridge, and compare each month's cohort total with the ledger."""
    return cohorts.reconcile_mrr(Tables.from_folder(spark, folder))


def account_master_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose stored tier, status or churn date does not match their contracts."""
    return renewals.find_account_master_drift(Tables.from_folder(spark, folder))


def coterminous_expansion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each won expansion is coterminous with a parent contract."""
    return renewals.audit_coterminous_expansions(
        Tables.from_folder(spark, folder).deals
    )
