"""Queries that compare usage with entitlements and identify accounts ready for expansion."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import feeds
from seatwise.operators import expansion, journeys, usage
from seatwise.sources.rulebook import get_current_rules
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.tables import Tables, read_table


def expansion_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that have outgrown their contracts, ranked by outreach priority."""
    return expansion.expansion_worklist(Tables.from_folder(spark, folder))


def priority_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the worklist's accounts and opportunity value by priority band."""
    return expansion.summarise_priority_bands(Tables.from_folder(spark, folder))


def readiness_index_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each candidate's readiness index to within one point, without ranking them."""
    return expansion.estimate_readiness(Tables.from_folder(spark, folder))


def overage_worklist_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the difference between the dashboard's overage and the worklist total."""
    return expansion.overage_worklist_gap(Tables.from_folder(spark, folder))


def usage_threshold_sweep(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Propose an expansion deal for each ready account with seat overage and no open expansion."""
    target = target or new_scratch_folder(spark, "sweep")
    return feeds.publish_expansion_proposals(Tables.from_folder(spark, folder), target)


def account_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each account's live contracts as of the reporting date."""
    tables = Tables.from_folder(spark, folder)
    return usage.account_holdings(tables.deals, tables.reporting_date)


def usage_score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage score and trend for every snapshot of each paying account."""
    return usage.compute_usage_score_trend(Tables.from_folder(spark, folder))


def sustained_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consecutive months each account has been at capacity."""
    return usage.compute_breach_streaks(Tables.from_folder(spark, folder))


def renewal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each live contract's churn probability using the rulebook's churn rates."""
    rules_df = get_current_rules(read_table(spark, folder, "rule_books"))
    return usage.estimate_renewal_risk(Tables.from_folder(spark, folder), rules_df)


def expansion_signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest whether the accounts flagged as ready at each past month end later expanded."""
    return journeys.backtest_expansion_signal(Tables.from_folder(spark, folder))
