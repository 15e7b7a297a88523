"""Publish the analytical reports and dashboard tables, and summarise a dataset."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.frames import stack, sum_by
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import (
    is_live,
    is_lost,
    is_open,
    is_won,
    mrr,
    weighted_value,
)
from seatwise.functions.numeric import MONEY, WEIGHTED_MONEY, money_sum, safe_divide
from seatwise.jobs import load
from seatwise.measures import evaluate, reports
from seatwise.operators import cohorts, expansion, price_test, usage
from seatwise.operators.constraints import Batch
from seatwise.policy import Policy
from seatwise.session import run_concurrently
from seatwise.sources.scratch import materialise
from seatwise.sources.store import Release, Table
from seatwise.sources.tables import Tables

log = logging.getLogger(__name__)

# Builds a group of related tables, keyed by table name.
PageBuilder = Callable[[], Mapping[str, DataFrame]]


def _publish_pages(tables: Tables, target: str, builders: list[PageBuilder]) -> Release:
    """Build and write the pages concurrently, and publish them as one release."""
    # Resolving the reporting date here also avoids a separate lookup for each page.
    log.info("publishing to %s as of %s", target, tables.reporting_date)
    release = Release(tables.deals.sparkSession, target)

    def write_page(builder: PageBuilder) -> None:
        release.write(*[Table(name).replace(df) for name, df in builder().items()])

    run_concurrently(
        release.spark, *[partial(write_page, builder) for builder in builders]
    )
    return release.publish()


def write_reports(tables: Tables, target: str, policy: Policy = Policy()) -> Release:
    """Publish the full ``price_test``, ``expansion`` and ``cohorts`` reports."""
    deals = price_test.with_strata(tables, policy.price_test)
    tiers = tables.tiers
    builders = [
        lambda: {
            "price_test": price_test.price_test_report(deals, tiers, policy.price_test)
        },
        lambda: {"expansion": expansion.expansion_worklist(tables, policy.expansion)},
        lambda: {"cohorts": cohorts.cohort_retention(tables)},
    ]
    return _publish_pages(tables, target, builders)


def report_totals(release: Release) -> DataFrame:
    """Return each report's row count and control total.

    The control totals are control-arm deals, contracted seats and paying account-months.
    """
    control_cols = {
        "price_test": F.when(
            F.col("contract_tier") != "PORTFOLIO", F.col("control_opps")
        ),
        "expansion": "contracted_seats",
        "cohorts": "active_accounts",
    }
    tables = {name: release.read(name) for name in control_cols}
    return load.table_totals(tables, control_cols, "bigint").withColumnRenamed(
        "table_name", "report"
    )


def load_and_report(
    spark: SparkSession,
    batch: Batch,
    warehouse: str,
    target: str,
    policy: Policy = Policy(),
    tolerate: Collection[str] = (),
) -> Release:
    """Validate and load a batch, then write the three reports from the loaded tables."""
    loaded = load.load_warehouse(spark, batch, warehouse, tolerate=tolerate)
    return write_reports(Tables(loaded.read), target, policy)


def refresh_dashboard(
    tables: Tables, target: str, policy: Policy = Policy()
) -> Release:
    """Publish the tables behind the overview, price test, expansion and retention pages."""

    def build_pricing() -> Mapping[str, DataFrame]:
        return {
            "price_test_matrix": reports.price_test_matrix(tables, policy.price_test)
        }

    def build_mrr() -> Mapping[str, DataFrame]:
        measures = [*reports.MRR_LEVELS, *reports.MRR_MOVEMENTS]
        monthly = materialise(
            evaluate(tables, measures, by=["month_end"], keep_empty=True)
        )
        return {
            "mrr_by_month": monthly.select("month_end", *reports.MRR_LEVELS),
            "customers_by_month": monthly.select(
                "month_end", "active_customers", "arpa"
            ),
            "mrr_movements_by_month": monthly.select(
                "month_end", *reports.MRR_MOVEMENTS
            ),
        }

    return _publish_pages(
        tables,
        target,
        [partial(reports.present_state, tables), build_pricing, build_mrr],
    )


def dataset_overview(tables: Tables, policy: Policy = Policy()) -> DataFrame:
    """Return a one-row summary of a dataset's size, expansion readiness and revenue base.

    An account is ready if it has a sustained capacity breach as of its own latest month.
    """
    live = is_live(date_literal(tables.reporting_date))
    accounts = tables.accounts.agg(
        F.count("*").alias("account_count"),
        F.count("churn_date").alias("churned_accounts"),
        F.count_if(usage.is_active()).alias("active_accounts"),
    )
    snapshots = tables.usage_snapshots.agg(F.count("*").alias("snapshot_count"))
    deals = tables.deals.agg(
        F.count("*").alias("deal_count"),
        F.count_if(is_won()).alias("deals_won"),
        F.count_if(is_lost()).alias("deals_lost"),
        F.count_if(is_open()).alias("deals_open"),
        F.count_if(live).alias("live_contracts"),
        money_sum(mrr(), where=live).alias("active_mrr"),
        F.sum(F.when(is_open(), weighted_value())).alias("weighted_open_acv"),
    )
    ready = usage.ready_accounts(tables, policy.expansion).agg(
        F.count("*").alias("ready_accounts")
    )
    return sum_by(stack([accounts, snapshots, deals, ready]), []).select(
        "account_count",
        "churned_accounts",
        "snapshot_count",
        "deal_count",
        "deals_won",
        "deals_lost",
        "deals_open",
        "ready_accounts",
        F.zeroifnull(safe_divide("ready_accounts", "active_accounts")).alias(
            "ready_share"
        ),
        "live_contracts",
        F.col("active_mrr").cast(MONEY),
        F.zeroifnull("weighted_open_acv")
        .cast(WEIGHTED_MONEY)
        .alias("weighted_open_acv"),
    )


def summarise(tables: Tables, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """Return the small summary tables for a dry run, keyed by title. Nothing is written."""
    stratified_deals = price_test.with_strata(tables, policy.price_test)
    return {
        "overview": dataset_overview(tables, policy),
        "price test": price_test.summarise_arms(
            stratified_deals, tables.tiers, policy.price_test
        ),
        "revenue base": reports.revenue_by(tables, "contract_tier"),
    }
