"""Queries for price test design, auditing and analysis, and for price planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatwise.models import bootstrap, demand, raking
from seatwise.operators import assignment, price_planning, price_test, renewals
from seatwise.sources.rulebook import get_current_rules
from seatwise.sources.tables import Tables, read_table


def price_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each tier's elasticity, margin uplift and verdict on the price increase."""
    tables = Tables.from_folder(spark, folder)
    return price_test.price_test_report(tables.deals, tables.tiers)


def elasticity_by_segment(
    spark: SparkSession,
    folder: str,
    segment: Sequence[str] = ("contract_tier", "industry"),
) -> DataFrame:
    """Estimate price elasticity by customer segment, for comparison with the tier as a whole."""
    tables = Tables.from_folder(spark, folder)
    experiment_deals_df = price_test.join_deals_to_accounts(
        tables.deals, tables.accounts
    )
    return price_test.estimate_price_elasticity(experiment_deals_df, segment)


def experiment_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price test's cells and stratum weights."""
    return price_test.build_experiment_cells(read_table(spark, folder, "deals"))


def stratification_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much deal mix would bias each tier's elasticity."""
    return price_test.compute_stratification_bias(read_table(spark, folder, "deals"))


def win_rate_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each tier's volume response into win rate and order size effects."""
    return price_test.compute_win_rate_effect(read_table(spark, folder, "deals"))


def margin_uplift_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each tier's margin change to volume, list price, discount and cost."""
    return price_test.build_margin_uplift_bridge(read_table(spark, folder, "deals"))


def price_test_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tier's minimum detectable volume loss and the additional deals required."""
    return price_test.compute_statistical_power(read_table(spark, folder, "deals"))


def elasticity_bootstrap(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Estimate each tier's elasticity with an account-level bootstrap confidence interval."""
    return bootstrap.bootstrap_elasticity(read_table(spark, folder, "deals"), seed=seed)


def raked_price_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return price test results with the arms raked to match on industry, region and deal type."""
    tables = Tables.from_folder(spark, folder)
    return raking.raked_price_test(tables.deals, tables.accounts)


def demand_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tier's order-size elasticity, controlling for deal type and headcount."""
    tables = Tables.from_folder(spark, folder)
    return demand.fit_demand_curve(tables.deals, tables.accounts)


def assign_matched_pairs(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Assign arms for a new test using account pairs matched on tier, signup month and size."""
    tables = Tables.from_folder(spark, folder)
    return assignment.assign_matched_pairs(tables.accounts, tables.deals, seed)


def label_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Label each deal with an arm based on its account, its deal type and the test window."""
    deals_df = read_table(spark, folder, "deals")
    return assignment.label_exposure(deals_df, assignment.get_observed_arms(deals_df))


def experiment_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find deals that violate the experiment design."""
    return assignment.audit_experiment_integrity(read_table(spark, folder, "deals"))


def arm_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check the balance of account covariates between the two arms."""
    tables = Tables.from_folder(spark, folder)
    return assignment.compute_arm_balance(tables.accounts, tables.deals)


def design_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the changes planned in the rulebook with those observed in the test."""
    rules_df = get_current_rules(read_table(spark, folder, "rule_books"))
    return price_planning.compare_design_to_observed(
        read_table(spark, folder, "deals"), rules_df
    )


def reprice_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice all deals using the rulebook's price card and planned demand response."""
    rules_df = get_current_rules(read_table(spark, folder, "rule_books"))
    return price_planning.reprice_deals(read_table(spark, folder, "deals"), rules_df)


def price_card_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate raising prices for no tiers, all tiers, or only the tiers that benefit."""
    return price_planning.simulate_price_card_rollout(
        read_table(spark, folder, "deals")
    )


def price_move_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate seats, revenue and margin for price changes from -10% to +25%.

    The result also identifies the best scenario for each tier.
    """
    tables = Tables.from_folder(spark, folder)
    return price_planning.simulate_price_moves(tables.deals, tables.tiers)


def renewal_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    """Compare contract renewal rates between the arms one year after the price test."""
    return renewals.compare_renewals_by_arm(Tables.a_year_later(spark, folder))
