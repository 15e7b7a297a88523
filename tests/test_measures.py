"""Tests for measure requests: group-by and filter consistency, and per-measure semantics."""

from datetime import date

import pytest

from seatwise import Tables
from seatwise.measures import MEASURES, evaluate, reports
from seatwise.measures.requests import evaluate_requests
from seatwise.plans import dashboard
from tests.builders import account, deal, make_df, snapshot, tables
from tests.comparison import assert_same_rows

SAMPLE_DATASET = {
    "accounts": [
        account(1),
        account(2, region="South", current_tier="Growth"),
        account(3),
    ],
    "deals": [
        deal(1, 1200, "2024-01-15", "2025-01-15"),
        deal(1, 2400, "2025-01-15", "2026-01-15", deal_type="renewal"),
        deal(
            2,
            6000,
            "2024-06-01",
            "2026-06-01",
            contract_tier="Growth",
            contracted_seats=40,
        ),
        deal(2, 1000, "2025-09-01", deal_stage="open", contract_tier="Growth"),
    ],
    "usage": [
        snapshot(account_id, "2025-03-31", n)
        for account_id, n in {1: 15, 2: 30, 3: 2}.items()
    ],
}


@pytest.fixture
def book(spark):
    return tables(spark, **SAMPLE_DATASET)


def test_grouped_measures_match_equivalent_filters(spark, awkward_folder):
    grouped = dashboard.measures_on_request(spark, awkward_folder)
    group_cols = grouped.columns[:3]
    rows = {row[:3]: row[3:] for row in grouped.collect()}
    assert len(rows) == grouped.count()
    for group in [
        ("North", "Starter", 2024),
        ("Süd", "Growth", 2025),
        ("North", "Growth", 2026),
    ]:
        where = dict(zip(group_cols, group))
        filtered = evaluate(
            Tables.from_folder(spark, awkward_folder), list(MEASURES), where=where
        )
        assert_same_rows(filtered, [rows[group]])


def test_date_grouping_uses_close_date_for_bookings_as_of_date_for_mrr_and_skips_capacity(
    book,
):
    measures = [
        "booked_acv",
        "as_of_date",
        "active_mrr",
        "active_customers",
        "active_seats",
    ]
    date_range = (date(2024, 1, 1), date(2026, 12, 31))
    assert_same_rows(
        evaluate(book, measures, by=["year_number"], span=date_range),
        [
            (2024, 7200, date(2024, 12, 31), 600, 2, 47),
            (2025, 2400, date(2025, 3, 31), 700, 2, 47),
            (2026, None, None, None, None, 47),
        ],
    )


def test_tier_grouping_applies_to_deals_but_not_usage(book):
    actual = evaluate(book, ["live_seats", "active_seats"], by=["tier_rank"])
    assert_same_rows(actual, [(1, 10, 47), (2, 40, 47), (3, None, 47)])


def test_seat_overage_is_netted_across_accounts_but_priced_per_account(book):
    measures = [
        "seats_over_contract",
        "expansion_acv_opportunity",
        "accounts_over_capacity",
    ]
    assert tuple(evaluate(book, measures).first()) == (0, 7 * 240, 1)


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ({"region": "South"}, (6000, 500)),
        ({"region": ["North", "South"], "deal_type": "renewal"}, (2400, 200)),
        ({"tier_rank": lambda rank: rank < 2, "year_month": "2024-01"}, (1200, 100)),
        ({"account_id": 2, "quarter_label": "Q1 2025"}, (None, 500)),
        ({"region": "Nowhere"}, (None, None)),
    ],
)
def test_filters(book, where, expected):
    assert (
        tuple(evaluate(book, ["booked_acv", "active_mrr"], where=where).first())
        == expected
    )


def test_non_contiguous_period_is_evaluated_as_of_its_last_day(book):
    actual = evaluate(book, ["active_mrr"], ["month_name"], {"month_number": [1, 5]})
    assert_same_rows(actual, [("Jan", 700), ("May", 100)])


def test_supports_earlier_reporting_date(spark):
    actual = evaluate(
        tables(spark, **SAMPLE_DATASET, as_of=date(2024, 5, 31)),
        ["active_mrr", "active_seats"],
    )
    assert tuple(actual.first()) == (100, None)


def test_overage_targets_are_sorted_descending(book):
    targets = reports.overage_targets(book).collect()
    assert [(row.account_id, row.seat_utilisation) for row in targets] == [
        (1, 1.5),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("measures", "by"),
    [
        ([], []),
        (["profit"], []),
        (["deal_count"], ["planet"]),
        (["booked_acv"], ["deal_stage"]),
        (["elasticity"], ["pricing_variant"]),
    ],
)
def test_invalid_requests_raise_value_error(book, measures, by):
    with pytest.raises(ValueError):
        evaluate(book, measures, by)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2027-12-31", ("2025-03-31", "2025-03-31", 700, 47, 7 * 240)),
        ("2025-01-20", ("2025-01-20", "2024-12-31", 700, 53, 3 * 160)),
        ("2024-12-31", ("2024-12-31", "2024-12-31", 600, 53, 3 * 160)),
    ],
    ids=["after the data", "between snapshots", "at a month end"],
)
def test_reporting_date_resolves_to_date_with_data(spark, as_of, expected):
    earlier_snapshots = [snapshot(1, "2024-12-31", 10), snapshot(2, "2024-12-31", 43)]
    usage = [
        *SAMPLE_DATASET["usage"],
        *earlier_snapshots,
        snapshot(1, "2025-01-17", 99),
    ]
    dataset = tables(
        spark, **SAMPLE_DATASET | {"usage": usage}, as_of=date.fromisoformat(as_of)
    )
    measures = ["active_mrr", "active_seats", "expansion_acv_opportunity"]
    actual = evaluate(dataset, ["as_of_date", "reporting_date", *measures]).first()
    assert (str(actual[0]), str(actual[1]), *actual[2:]) == expected
    assert_same_rows(
        reports.present_state(dataset)["headline"], evaluate(dataset, reports.HEADLINE)
    )


def test_dashboard_rollup_matches_individual_reports(spark, awkward_folder):
    dataset = Tables.from_folder(spark, awkward_folder)
    pages = reports.present_state(dataset)
    assert_same_rows(
        pages["revenue_by_tier"], reports.revenue_by(dataset, "contract_tier")
    )
    assert_same_rows(pages["revenue_by_region"], reports.revenue_by(dataset, "region"))
    assert_same_rows(pages["overage_targets"], reports.overage_targets(dataset))


def test_saved_requests_succeed_or_fail_independently(spark, book):
    def make_request(request_id, measures, group_by=None, filters=()) -> dict:
        filter_specs = [
            entry and {"attribute": entry[0], "allowed": entry[1]} for entry in filters
        ]
        return {
            "request_id": request_id,
            "measures": measures,
            "group_by": group_by,
            "filters": filter_specs,
        }

    booked_acv = "booking_measures.booked_acv"
    mrr = "recurring_measures.active_mrr"
    date_filters = [
        ("date_key", ["2024-03-01", "2025-02-01", None]),
        ("date_key", ["2024-03-01"]),
        None,
    ]
    requests = [
        make_request(
            1, [booked_acv, None, booked_acv], ["region"], [("churn_date", [""])]
        ),
        make_request(2, [mrr, "dashboard_refresh.as_of_date"], None, date_filters),
        make_request(3, [booked_acv], ["planet"]),
        make_request(4, None),
    ]
    results = evaluate_requests(book, make_df(spark, "measure_requests", requests))
    assert_same_rows(
        results.withColumn("error", results.error.substr(1, 7)),
        [
            (1, ["North"], booked_acv, "3600.00", None),
            (1, ["South"], booked_acv, "6000.00", None),
            (2, [], mrr, "100.00", None),
            (2, [], "dashboard_refresh.as_of_date", "2025-03-31", None),
            (3, None, None, None, "unknown"),
            (4, None, None, None, "name at"),
        ],
    )


def test_saved_requests_avoid_broadcast_joins_on_account_id(spark, book, capsys):
    measures = ["booking_measures.booked_acv", "capacity_measures.live_seats"]
    requests = [
        {"request_id": request_id, "measures": measures, "group_by": [attribute]}
        for request_id, attribute in enumerate(["region", "contract_tier"])
    ]
    results = evaluate_requests(book, make_df(spark, "measure_requests", requests))
    assert len(results.collect()) == 2 * (2 + 3)
    results.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    joins = [line for line in plan_lines if "Join [account_id" in line]
    assert joins and not any("Broadcast" in join for join in joins)
