"""Tests for recurring revenue, retention and renewals, using hand-calculated examples."""

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seatwise.measures import evaluate, reports
from seatwise.operators import cohorts, journeys, renewals
from seatwise.plans import revenue
from tests.builders import account, deal, make_df, snapshot, tables
from tests.comparison import connect


@pytest.fixture
def two_accounts(spark):
    """Build two accounts: one expands then contracts, the other churns then reactivates."""
    deals = [
        deal(1, 1200, "2024-01-15", "2025-01-15"),
        deal(1, 600, "2024-02-10", "2024-04-30"),
        deal(2, 2400, "2024-01-31", "2024-03-15"),
        deal(2, 1200, "2024-05-01", "2025-05-01"),
        deal(2, 9999, deal_stage="open"),
    ]
    return tables(spark, [account(1), account(2)], deals, [snapshot(1, "2024-05-31")])


def test_cohort_bridge_matches_worked_example(two_accounts):
    assert [row[5:13] for row in cohorts.cohort_retention(two_accounts).collect()] == [
        (0, 300, 0, 0, 0, 300, None, None),
        (300, 0, 50, 0, 0, 350, 116.7, 100.0),
        (350, 0, 0, 0, -200, 150, 42.9, 42.9),
        (150, 0, 0, -50, 0, 100, 66.7, 66.7),
        (100, 0, 100, 0, 0, 200, 200.0, 100.0),
    ]


def test_waterfall_counts_reactivation_as_new_mrr(two_accounts):
    may_row = reports.mrr_waterfall(two_accounts).orderBy("month_end").collect()[-1]
    assert (may_row.new_mrr, may_row.expansion_mrr) == (100, 0)


def test_reconciliation_fails_on_unbalanced_bridge(two_accounts, monkeypatch):
    unbalanced_df = cohorts.cohort_bridge(two_accounts).withColumn(
        "churned_mrr", F.lit(0)
    )
    monkeypatch.setattr(cohorts, "cohort_bridge", lambda _: unbalanced_df)
    with pytest.raises(
        SparkRuntimeException, match="cohort 2024-01 does not close in 2024-03"
    ):
        cohorts.reconcile_mrr(two_accounts).collect()


def test_retention_uses_customers_active_one_year_earlier(spark):
    prior = ("2024-01-01", "2024-02-29")
    current = ("2025-01-01", "2026-01-01")
    deals = [
        deal(acct_id, 12 * mrr, *prior)
        for acct_id, mrr in {1: 100, 2: 100, 3: 200}.items()
    ]
    deals += [
        deal(acct_id, 12 * mrr, *current)
        for acct_id, mrr in {1: 150, 2: 60, 4: 500}.items()
    ]
    dataset = tables(spark, deals=deals, usage=[snapshot(1, "2025-02-28")])
    rates = evaluate(dataset, reports.RETENTION_RATES).first()
    assert tuple(rates) == pytest.approx((0.525, 0.4, 2 / 3))


def test_deep_renewal_chain_resolves_to_root_deal(spark):
    dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(1002)]
    chain = [
        deal(
            1,
            100 + depth,
            dates[depth],
            dates[depth + 1],
            deal_id=f"L{depth}",
            deal_type="renewal",
        )
        for depth in range(1001)
    ]
    rows = renewals.build_renewal_chains(make_df(spark, "deals", chain)).collect()
    assert {row.deal_id: row.depth for row in rows} == {
        f"L{depth}": depth for depth in range(1001)
    }
    assert {row.root_deal_id for row in rows} == {"L0"}
    assert max(row.price_index for row in rows) == pytest.approx(11)


CUSTOMER_COUNTS_SQL = """
    SELECT as_of_date, region, contract_tier, count(*), count(DISTINCT account_id)
    FROM (
        SELECT least(last_day(unnest(generate_series(
            TIMESTAMP '2020-01-01', max(recorded_date), INTERVAL 1 MONTH))), max(recorded_date))
            AS as_of_date
        FROM usage_snapshots)
    JOIN deals ON deal_stage = 'closed_won'
        AND contract_start_date <= as_of_date AND as_of_date < contract_end_date
    JOIN accounts USING (account_id)
    GROUP BY as_of_date, CUBE (region, contract_tier)
"""


def test_customer_estimates_are_close_to_exact_counts(
    spark, large_folder, awkward_folder
):
    for folder in (large_folder, awkward_folder):
        exact = {
            row[:3]: row[3:]
            for row in connect(folder).sql(CUSTOMER_COUNTS_SQL).fetchall()
        }
        estimates = revenue.active_customers_approx(spark, folder).collect()
        assert len(estimates) == len(exact)
        for row in estimates:
            contract_count, customer_count = exact[row[:3]]
            assert row.live_contracts == contract_count
            assert abs(row.customers - customer_count) <= max(0.03 * customer_count, 1)


def test_tier_migration_tracks_account_from_initial_tier_across_contract_gap(spark):
    deals = [
        deal(1, 1200, "2025-01-15", "2025-03-01"),
        deal(1, 2400, "2025-04-30", "2026-01-01", contract_tier="Growth"),
        deal(2, 120, "2025-03-05", "2026-01-01"),
        deal(2, 600, "2025-03-05", "2025-04-20", contract_tier="Enterprise"),
    ]
    dataset = tables(spark, deals=deals, usage=[snapshot(1, "2025-05-30")])
    assert sorted(journeys.compute_tier_migration(dataset).collect()) == [
        ("Starter", 0, "Enterprise", 1, 60, 0.5),
        ("Starter", 0, "Starter", 1, 100, 0.5),
        ("Starter", 1, "Starter", 2, 110, 1),
        ("Starter", 2, "none", 1, 0, 1),
        ("Starter", 3, "Growth", 1, 200, 1),
    ]


def test_backtest_uses_point_in_time_seat_counts(spark):
    dates = [
        "2025-01-31",
        "2025-02-28",
        "2025-03-15",
        "2025-03-31",
        "2025-04-30",
        "2025-07-31",
    ]
    usage = [snapshot(1, recorded_date, seats=20) for recorded_date in dates]
    deals = [
        deal(1),
        deal(1, 500, "2025-04-10", deal_type="expansion", contracted_seats=30),
    ]
    result_df = journeys.backtest_expansion_signal(
        tables(spark, deals=deals, usage=usage)
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (False, 1, 1, 500, 1),
        (False, 1, 1, 500, 1),
        (True, 1, 1, 500, 1),
        (False, 1, 0, 0, 0),
    ]


def test_renewal_rates_by_arm(spark):
    def make_deal(account_id: int, arm: str, end="2025-01-15") -> dict:
        return deal(account_id, 100, end=end, pricing_variant=arm)

    deals = [
        make_deal(1, "control"),
        make_deal(1, "control"),
        make_deal(2, "control"),
        make_deal(3, "test"),
    ]
    deals += [
        make_deal(4, "test", "2025-02-01"),
        deal(1, start="2025-01-15", deal_type="upgrade"),
    ]
    deals += [deal(3, start="2025-01-16", deal_type="renewal")]
    result_df = renewals.compare_renewals_by_arm(
        tables(spark, deals=deals, usage=[snapshot(1, "2025-01-31")])
    )
    counts = (2, 1, 0, 1, 1, 0, 300, 100, 100, 100)
    ci_margin = 196 * (0.25 / 2) ** 0.5
    assert result_df.first()[1:] == pytest.approx(
        (*counts, 0.5, 0, -50, -50 - ci_margin, -50 + ci_margin)
    )
