"""Dashboard queries: booking, forecast, experiment and capacity measures by dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seatwise.jobs import reporting
from seatwise.measures import MEASURES, evaluate, reports
from seatwise.measures.requests import evaluate_requests
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.tables import Tables, read_table


def dashboard_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the dashboard tables and return the headline metrics."""
    target = target or new_scratch_folder(spark, "dashboard")
    return reporting.refresh_dashboard(Tables.from_folder(spark, folder), target).read(
        "headline"
    )


def measures_on_request(
    spark: SparkSession,
    folder: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("region", "contract_tier", "year_number"),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Evaluate measures with custom grouping and filters (default: all, by region, tier, year)."""
    return evaluate(Tables.from_folder(spark, folder), measures, by, where)


def saved_measure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all requests that report users have saved in ``measure_requests``."""
    requests_df = read_table(spark, folder, "measure_requests")
    return evaluate_requests(Tables.from_folder(spark, folder), requests_df)


def booking_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sixteen booking measures by close month and region."""
    return reports.bookings_by_month_and_region(Tables.from_folder(spark, folder))


def revenue_by_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of revenue, margin, price and discount over region, industry and tier."""
    return reports.revenue_cube(Tables.from_folder(spark, folder))


def open_deal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings plus probability-weighted open deals by quarter and tier."""
    return reports.quarterly_forecast(Tables.from_folder(spark, folder))


def experiment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price test's arm totals and uplifts by region and tier."""
    return reports.arms_by_region_and_tier(Tables.from_folder(spark, folder))


def price_test_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded price test results for the dashboard, one row per tier."""
    return reports.price_test_matrix(Tables.from_folder(spark, folder))


def capacity_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare active seats with contracted seats by region and current tier."""
    return reports.capacity_by_region_and_tier(Tables.from_folder(spark, folder))


def overage_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that exceed their contracted seats, largest opportunity first."""
    return reports.overage_targets(Tables.from_folder(spark, folder))


def measure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return measures from every category in one table, by industry, tier and year."""
    return reports.yearly_overview(Tables.from_folder(spark, folder))


def account_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's bookings, forecast, recurring revenue, retention and seat usage."""
    return reports.account_scorecard(Tables.from_folder(spark, folder))
