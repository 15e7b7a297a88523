"""Measure how ledger updates restate previously reported monthly recurring revenue (MRR)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.frames import stack
from seatwise.functions.dates import date_literal, month_end_of, month_ordinal
from seatwise.functions.numeric import MONEY
from seatwise.operators.balances import (
    build_balance_steps,
    contracts,
    month_end_span,
    totals_per_tick,
)
from seatwise.sources.tables import Tables


def compute_mrr_restatement(
    ledger_before: DataFrame, tables_after: Tables
) -> DataFrame:
    """Compare month-end MRR in both ledgers, from first signup to the latest month with usage."""
    ledgers = {"before": ledger_before, "after": tables_after.deals}
    all_contracts = stack(
        contracts(ledger).withColumn("book", F.lit(name))
        for name, ledger in ledgers.items()
    )
    span_start, span_end = month_end_span()
    spans = {
        name: (F.when(F.col("book") == name, span_start), span_end) for name in ledgers
    }
    start_month = month_ordinal(date_literal(tables_after.first_signup))
    end_month = month_ordinal(date_literal(tables_after.reporting_date)) + 1

    metrics = {
        "mrr_before": F.col("before_mrr"),
        "mrr_after": F.col("after_mrr"),
        "accounts_restated": (F.col("before_mrr") != F.col("after_mrr")).cast("int"),
        "customers_after": (F.col("after_contracts") > 0).cast("int"),
    }
    revenue = totals_per_tick(
        build_balance_steps(all_contracts, ["account_id"], spans, end_month),
        [],
        metrics,
        end_month,
    )
    metered_counts = tables_after.usage_snapshots.groupBy(
        month_ordinal("recorded_date").alias("tick")
    ).agg(F.count_distinct("account_id").alias("metered_accounts"))
    month_spine = all_contracts.sparkSession.range(1, numPartitions=1).select(
        F.explode(
            F.when(start_month < end_month, F.sequence(start_month, end_month - 1))
        ).alias("tick")
    )
    return (
        month_spine.join(revenue, "tick", "left")
        .join(metered_counts, "tick", "left")
        .fillna(0)
        .select(
            month_end_of("tick").alias("month_end"),
            F.col("mrr_before").cast(MONEY),
            F.col("mrr_after").cast(MONEY),
            (F.col("mrr_after") - F.col("mrr_before")).cast(MONEY).alias("restatement"),
            "accounts_restated",
            "customers_after",
            "metered_accounts",
        )
    )
