"""Tests for price test analysis and arm assignment, using hand-calculated examples."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatwise import Tables
from seatwise.jobs.reporting import summarise
from seatwise.measures import evaluate
from seatwise.measures.tie_out import reconcile_reports
from seatwise.operators import assignment, price_test
from seatwise.policy import PriceTestDesign
from seatwise.sources.rulebook import get_current_policy
from tests.builders import account, deal, make_df, rule_book, tables
from tests.comparison import assert_same_rows, connect


def make_arm_deals(
    arm: str, seat_price, deal_type: str, *seats: int, tier="Starter"
) -> list[dict]:
    """Build one deal per seat count, where 0 means a lost deal. Each seat costs 40 to serve."""
    return [
        deal(
            price=seat_price * (won_seats or 5),
            unit_cost=40 * won_seats,
            contracted_seats=won_seats or 5,
            deal_stage="closed_won" if won_seats else "closed_lost",
            pricing_variant=arm,
            deal_type=deal_type,
            contract_tier=tier,
        )
        for won_seats in seats
    ]


def make_example_deals(test_price=110, tier="Starter") -> list[dict]:
    return [
        *make_arm_deals("control", 100, "new_business", 10, 20, tier=tier),
        *make_arm_deals("control", 100, "expansion", 6, 0, tier=tier),
        *make_arm_deals("test", test_price, "new_business", 9, 12, 15, tier=tier),
        *make_arm_deals("test", test_price, "expansion", 3, 0, tier=tier),
    ]


def report(spark, deals, design=PriceTestDesign()):
    dataset = tables(spark, deals=deals)
    return price_test.price_test_report(dataset.deals, dataset.tiers, design).collect()


def test_report_matches_worked_example(spark):
    tier, portfolio = report(spark, make_example_deals())
    assert tier[1:12] == (4, 5, 36, 39, 100.0, 110.0, 10.0, -25.0, -2.5, -6.34, 5.36)
    assert (tier.volume_effect, tier.win_rate_gap_pp) == ("not significant", 0.0)
    assert (tier.control_gm_per_opp, tier.test_gm_per_opp, tier.gm_uplift_pct) == (
        540,
        473,
        -12.5,
    )
    assert tier.recommendation == "REJECT - margin dilutive"
    assert (portfolio.gm_uplift_pct, portfolio.elasticity) == (-12.5, None)


def test_measures_match_report_except_for_unstratified_win_rate(spark):
    measure_names = ["elasticity", "acv_uplift", "margin_uplift", "win_rate_gap_pp"]
    result = evaluate(tables(spark, deals=make_example_deals()), measure_names).first()
    assert tuple(result) == pytest.approx((-2.5, -630, -270, 5.0))


def test_unstratified_estimate_understates_elasticity(spark):
    bias = price_test.compute_stratification_bias(
        tables(spark, deals=make_example_deals()).deals
    ).first()
    assert (bias.naive_elasticity, bias.stratified_elasticity) == pytest.approx(
        (-4 / 3, -2.5)
    )
    assert (
        report(spark, make_example_deals(), PriceTestDesign(strata=()))[0].elasticity
        == -1.33
    )


def test_excludes_strata_with_wins_in_only_one_arm(spark):
    one_sided = make_arm_deals("control", 100, "renewal", 500) + make_arm_deals(
        "test", 110, "renewal", 0
    )
    assert report(spark, make_example_deals() + one_sided) == report(
        spark, make_example_deals()
    )


def test_report_sorts_by_tier_rank_and_orders_ci_bounds_for_price_cuts(spark):
    prices = {"Enterprise": 100, "Growth": 90, "Starter": 200}
    rows = report(
        spark,
        [d for tier, price in prices.items() for d in make_example_deals(price, tier)],
    )
    assert [row.contract_tier for row in rows] == [
        "Starter",
        "Growth",
        "Enterprise",
        "PORTFOLIO",
    ]
    raised, cut, unchanged, _ = rows
    assert raised.recommendation == "ADOPT"
    assert (cut.elasticity_ci_lo, cut.elasticity, cut.elasticity_ci_hi) == (
        -5.36,
        2.5,
        6.34,
    )
    assert (unchanged.elasticity, unchanged.elasticity_ci_lo) == (None, None)


@pytest.mark.parametrize(
    ("test_price", "verdict"),
    [(100, "ADOPT - marginal"), (102.99, "ADOPT - marginal"), (103, "ADOPT")],
)
def test_verdict_thresholds_are_inclusive(spark, test_price, verdict):
    deals = make_arm_deals("control", 100, "expansion", 7, 0, 0)
    deals += make_arm_deals("test", test_price, "expansion", *[7, 0, 0] * 7)
    assert report(spark, deals)[0].recommendation == verdict
    assert evaluate(tables(spark, deals=deals), ["verdict"]).first().verdict == verdict


PAIRS_SQL = """
    SELECT *, pair_no * 2 <= count(*) OVER (PARTITION BY current_tier, signup_month) AS paired
    FROM (
        SELECT account_id, current_tier, date_trunc('month', signup_date)::DATE AS signup_month,
               coalesce(seats, 0) AS baseline_seats,
               (row_number() OVER (PARTITION BY current_tier, signup_month
                                   ORDER BY baseline_seats, account_id) + 1) // 2 AS pair_no
        FROM accounts LEFT JOIN (
            SELECT account_id, first(contracted_seats ORDER BY close_date, transaction_id) AS seats
            FROM deals WHERE deal_type = 'new_business' GROUP BY account_id) USING (account_id))
"""


def test_matched_pairs_are_adjacent_with_one_account_per_arm(
    spark, awkward_folder, as_on_a_cluster
):
    dataset = Tables.from_folder(spark, awkward_folder)
    assigned_df = assignment.assign_matched_pairs(dataset.accounts, dataset.deals)
    assert_same_rows(
        assigned_df.drop("arm"), connect(awkward_folder).sql(PAIRS_SQL).fetchall()
    )
    arms = defaultdict(list)
    for row in assigned_df.collect():
        arms[row.current_tier, row.signup_month, row.pair_no].append(row.arm)
    assert {tuple(sorted(pair)) for pair in arms.values()} == {
        ("control",),
        ("control", "test"),
    }


def test_arm_assignment_is_unbiased_and_deterministic_per_seed(spark, large_folder):
    dataset = Tables.from_folder(spark, large_folder)

    def get_first_arm_per_pair(accounts_df, seed: int) -> list[str]:
        pairs_df = assignment.assign_matched_pairs(
            accounts_df, dataset.deals, seed
        ).where("paired")
        sorted_df = pairs_df.orderBy(
            "current_tier", "signup_month", "baseline_seats", "account_id"
        )
        return [row.arm for row in sorted_df.collect()[::2]]

    arms = get_first_arm_per_pair(dataset.accounts, seed=0)
    assert 0.47 < arms.count("test") / len(arms) < 0.53
    assert get_first_arm_per_pair(dataset.accounts.repartition(5), seed=0) == arms
    assert get_first_arm_per_pair(dataset.accounts, seed=1) != arms


def test_margin_bridge_matches_worked_example(spark):
    # The test arm lists seats at 125 with a 12% discount. At the control arm's exposure it sells 27
    # seats instead of 36. Volume effect: -9 * 60; list price: 27 * 25; discount: -27 * 15.
    deals = make_example_deals()
    for row in deals[4:]:
        row["list_price"] = row["realized_price"] / 0.88
    bridge = price_test.build_margin_uplift_bridge(
        tables(spark, deals=deals).deals
    ).first()
    assert bridge[1:] == pytest.approx((2160, -540, 675, -405, 0, 1890))


def test_statistical_power_matches_worked_example(spark):
    # The variance of seats per deal is 50 and 18 in the control strata, 9 and 4.5 in the test strata.
    std_error = math.sqrt((2 * 50 + 2 * 18) / 36**2 + (4 / 3 * 9 + 2 * 4.5) / 27**2)
    ci_margin = 1.96 * std_error * 0.75 / 0.1
    result = price_test.compute_statistical_power(
        tables(spark, deals=make_example_deals()).deals
    ).first()
    assert result[3:] == pytest.approx(
        (1 - math.exp(-2.8016 * std_error), ci_margin, 463), rel=1e-4
    )


@pytest.fixture
def two_regions(spark):
    north = [row | {"account_id": 1} for row in make_example_deals()]
    south = [
        *make_arm_deals("control", 100, "expansion", 10, 30),
        *make_arm_deals("test", 120, "expansion", 19),
    ]
    accounts = [account(1), account(2, region="South")]
    return tables(spark, accounts, north + [row | {"account_id": 2} for row in south])


def test_estimates_elasticity_per_segment(two_regions):
    deals_df = price_test.join_deals_to_accounts(
        two_regions.deals, two_regions.accounts
    )
    result_df = price_test.estimate_price_elasticity(deals_df, ["region"])
    assert_same_rows(
        result_df.select(
            "region", "price_change", "quantity_change", "elasticity", "margin_uplift"
        ),
        [
            ("North", 0.1, -0.25, -2.5, -0.125),
            ("South", 0.2, -0.05, -0.25, 38 * 80 / 2400 - 1),
        ],
    )


@pytest.mark.parametrize(
    ("strata", "raised_seats"),
    [(["contract_tier"], 58), (["contract_tier", "region"], 39 * 4 / 5 + 19 * 2)],
)
def test_reports_and_measures_use_rulebook_strata(
    spark, two_regions, strata, raised_seats
):
    rules_df = make_df(
        spark, "rule_books", [rule_book(experiment={"stratification": strata})]
    )
    design = get_current_policy(rules_df).price_test
    expected = raised_seats / 76 - 1
    deals_df = price_test.with_strata(two_regions, design)
    report_df = price_test.estimate_price_elasticity(deals_df, design=design)
    measures_df = evaluate(two_regions, ["quantity_change"], design=design)
    for result_df in (report_df, measures_df):
        assert result_df.first().quantity_change == pytest.approx(expected)


def test_rejects_rulebook_with_unknown_strata(spark):
    rules_df = make_df(
        spark, "rule_books", [rule_book(experiment={"stratification": ["planet"]})]
    )
    with pytest.raises(ValueError, match="planet"):
        get_current_policy(rules_df)


def test_dry_run_summary_matches_worked_example(spark):
    summary = summarise(tables(spark, deals=make_example_deals()))
    assert_same_rows(
        summary["price test"],
        [
            ("Starter", "control", 4, 36, 100.0, 75.0, 60.0, 540.0, -2.5, -1.5),
            ("Starter", "test", 5, 39, 110.0, 75.0, 63.6, 473.0, -2.5, -1.5),
        ],
    )
    assert_same_rows(
        summary["revenue base"], [("Starter", 7, 7890, 4890 / 7890, 105.2, 0.0, 4890)]
    )


def test_reconciliation_detects_error_on_one_side(spark, monkeypatch):
    dataset = tables(spark, deals=make_example_deals())
    original_fn = price_test.with_outcomes
    assert [row.agree for row in reconcile_reports(dataset).collect()] == [True] * 3

    def with_doubled_seats(strata_df):
        return original_fn(strata_df).withColumn(
            "raised_seats", 2 * F.col("raised_seats")
        )

    monkeypatch.setattr(price_test, "with_outcomes", with_doubled_seats)
    matches = dict(reconcile_reports(dataset).select("figure", "agree").collect())
    assert matches == {
        "price_change": True,
        "quantity_change": False,
        "elasticity": False,
    }


def test_reconciliation_explains_all_sample_data_differences(spark, sample_folder):
    rows = reconcile_reports(Tables.from_folder(spark, sample_folder)).collect()
    assert all(row.agree for row in rows) and any(row.explained for row in rows)
