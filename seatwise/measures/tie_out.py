"""Reconcile the analytical reports against the dashboard measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.dates import date_literal, month_end_of, month_ordinal
from seatwise.functions.deals import ARMS
from seatwise.functions.numeric import EPSILON, safe_divide, relative_change
from seatwise.measures.evaluation import evaluate
from seatwise.operators import cohorts, price_test
from seatwise.operators.balances import contracts, explode_ticks, month_end_span
from seatwise.sources.tables import Tables

# Absolute tolerance for numerical noise, well below a cent and the precision of any report.
TOLERANCE = 1e-6


def _unpivot_metrics(value_col: str, *dfs: DataFrame) -> DataFrame:
    """Unpivot metrics into ``value_col`` and union them. Each input's first column is its scope."""

    def unpivot(df: DataFrame) -> DataFrame:
        scope_col, *metric_cols = df.columns
        values = [F.col(name).cast("double").alias(name) for name in metric_cols]
        return df.unpivot(
            F.col(scope_col).cast("string").alias("scope"), values, "figure", value_col
        )

    return stack(map(unpivot, dfs))


def _price_response_from_cells(deals_df: DataFrame) -> DataFrame:
    """Compute each tier's price response from weighted means of the published experiment cells.

    The dashboard instead scales one arm's totals to the other arm's exposure.
    """

    def compute_weighted_change(mean: Column, weight_col: str) -> Column:
        control, test = (
            F.sum(F.when(F.col("pricing_variant") == arm, mean * F.col(weight_col)))
            for arm in ARMS
        )
        return relative_change(test, control)

    cells_by_tier = (
        price_test.build_experiment_cells(deals_df)
        .where("paired")
        .groupBy("contract_tier")
    )
    return cells_by_tier.agg(
        compute_weighted_change(safe_divide("revenue", "seats"), "seat_weight").alias(
            "price_change"
        ),
        compute_weighted_change(F.col("seat_mean"), "opportunity_weight").alias(
            "quantity_change"
        ),
    ).withColumn("elasticity", safe_divide("quantity_change", "price_change"))


def _mrr_before_signup(tables: Tables) -> DataFrame:
    """Return MRR per month (``tick``) from accounts that sign up in a later month."""
    start_month, stop_month = month_end_span()
    intervals_df = contracts(tables.deals).select(
        "account_id", start_month.alias("tick"), stop_month.alias("stop"), "mrr"
    )
    pre_signup_df = (
        sum_by(intervals_df, ["account_id", "tick", "stop"])
        .join(tables.accounts, "account_id")
        .select(
            "tick", F.least("stop", month_ordinal("signup_date")).alias("until"), "mrr"
        )
        .where(F.col("tick") < F.col("until"))
    )
    return explode_ticks(sum_by(pre_signup_df, ["tick", "until"]))


def reconcile_reports(tables: Tables) -> DataFrame:
    """Compare reports with measures on price response per tier and MRR per complete month.

    Cohorts exclude revenue from before an account's signup month. That variance is computed
    independently as ``explained``. ``agree`` is true if the remaining difference is within
    tolerance, and false if the metric is missing from either side.
    """
    is_complete_month = F.col("month_end") <= date_literal(tables.reporting_date)

    def sum_by_month(df: DataFrame, amount_col: str) -> DataFrame:
        by_month = df.groupBy(month_end_of("tick").alias("month_end"))
        return by_month.agg(F.sum(amount_col).alias("mrr")).where(is_complete_month)

    cohort_mrr_df = sum_by_month(cohorts.cohort_bridge(tables), "ending_mrr")
    reported_df = _unpivot_metrics(
        "reported", _price_response_from_cells(tables.deals), cohort_mrr_df
    )
    explained_df = _unpivot_metrics(
        "explained", sum_by_month(_mrr_before_signup(tables), "mrr")
    )

    monthly_mrr_df = evaluate(
        tables, ["active_mrr"], ["month_end"], keep_empty=True
    ).where(is_complete_month)
    monthly_mrr_df = monthly_mrr_df.select(
        "month_end", F.zeroifnull("active_mrr").alias("mrr")
    )
    response_measures = ["price_change", "quantity_change", "elasticity"]
    measured_df = _unpivot_metrics(
        "measured",
        evaluate(tables, response_measures, ["contract_tier"]),
        monthly_mrr_df,
    )

    expected = F.col("reported") + F.col("explained")
    actual = F.col("measured")
    within_tolerance = F.abs(expected - actual) <= TOLERANCE + F.abs(actual) * EPSILON
    is_reconciled = F.coalesce(within_tolerance, F.lit(False))
    return (
        reported_df.join(measured_df, ["figure", "scope"], "full")
        .dropna(how="all", subset=["reported", "measured"])
        .join(explained_df, ["figure", "scope"], "left")
        .fillna({"explained": 0.0})
        .withColumn("agree", is_reconciled)
    )
