"""Tests that physical plans retain the optimisations needed for large tables."""

import re

import pytest

from seatwise.plans.definitions import queries
from tests.event_log import recorded

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, small_folder, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name: str) -> str:
        queries()[name](spark, small_folder).explain()
        return capsys.readouterr().out

    return explain


def find_deals_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/deals.parquet" in line
    ]


def test_price_test_report_scans_deals_once_with_variant_filter_pushdown(plan_of):
    (scan,) = find_deals_scans(plan_of("price_test_report"))
    assert "In(pricing_variant, [control,test])" in scan
    assert "deal_id" not in scan and "close_date" not in scan


def test_reporting_date_filters_are_pushed_down(plan_of):
    plan = plan_of("capacity_measures")
    assert re.search(r"EqualTo\(recorded_date,\d{4}-", plan)
    assert re.search(r"GreaterThan\(contract_end_date,\d{4}-", plan)


def test_measure_request_prunes_unused_columns(plan_of):
    (scan,) = find_deals_scans(plan_of("open_deal_forecast"))
    assert not re.search("unit_cost|list_price|contracted_seats|account_id", scan)


def test_old_snapshots_are_dropped_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 4, Partial", plan_of("overage_worklist_gap"))


@pytest.mark.parametrize(
    "name",
    [
        "account_scorecard",
        "cohort_retention",
        "daily_active_mrr",
        "mrr_movements",
        "mrr_trend",
        "retention_measures",
    ],
)
def test_revenue_time_series_scans_deals_once_without_calendar_join(plan_of, name):
    plan = plan_of(name)
    assert len(find_deals_scans(plan)) == 1
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "name", ["check_deals", "check_required", "deal_approval_routing"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "scans"), [("dashboard_refresh", 3), ("booking_measures", 1)]
)
def test_deals_scan_count_per_job(spark, small_folder, configure, name, scans):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with recorded(spark) as run:
        queries()[name](spark, small_folder).collect()
    assert run.scans_of("deals") == scans
