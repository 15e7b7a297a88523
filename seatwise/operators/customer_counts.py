"""Approximate distinct paying customers per dimension combination, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.dates import date_literal, month_end_of, month_ordinal
from seatwise.operators.balances import contracts, explode_ticks, month_end_span
from seatwise.operators.skew import salted_join
from seatwise.sources.tables import Tables


def estimate_active_customers(
    tables: Tables,
    dimensions: Sequence[str] = ("region", "contract_tier"),
    log2_registers: int = 14,
) -> DataFrame:
    """Count active contracts and estimate distinct accounts per month end, cubed by ``dimensions``.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. Each contract goes
    into one sketch, keyed by dimension values and month range. These are then merged per month
    and grouping set. The default size has a standard error of 0.8%. The last month is evaluated
    as of the reporting date.
    """
    reporting_date = date_literal(tables.reporting_date)
    start_month, end_month = month_end_span()
    end_month = F.when(
        F.col("contract_end_date") <= reporting_date, end_month
    ).otherwise(month_ordinal(reporting_date) + 1)
    eligible_contracts = contracts(tables.deals).where(
        (F.col("contract_start_date") <= reporting_date) & (start_month < end_month)
    )
    merge_aggs = [
        F.sum("live_contracts").alias("live_contracts"),
        F.hll_union_agg("accounts").alias("accounts"),
    ]
    interval_sketches = (
        salted_join(
            eligible_contracts,
            tables.accounts,
            ["account_id"],
            spread_by="deal_id",
            how="inner",
        )
        .groupBy(*dimensions, start_month.alias("tick"), end_month.alias("until"))
        .agg(
            F.count("*").alias("live_contracts"),
            F.hll_sketch_agg("account_id", log2_registers).alias("accounts"),
        )
    )
    monthly_sketches = (
        explode_ticks(interval_sketches).groupBy("tick", *dimensions).agg(*merge_aggs)
    )
    return (
        monthly_sketches.cube("tick", *dimensions)
        .agg(*merge_aggs)
        .dropna(subset="tick")
        .select(
            F.least(month_end_of("tick"), reporting_date).alias("as_of_date"),
            *dimensions,
            "live_contracts",
            F.hll_sketch_estimate("accounts").alias("customers"),
        )
    )
