"""Tests for batch job outputs, idempotency and failure recovery."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from seatwise import Release, Tables
from seatwise.jobs import reporting
from seatwise.jobs.cycles import backfill_cycles
from seatwise.operators import constraints
from seatwise.plans import governance, loading, quality
from seatwise.sources.tables import read_staged, read_table
from tests import builders
from tests.builders import TIERS, account, change, deal, reading, snapshot, tables
from tests.comparison import assert_same_rows


def make_valid_batch(spark, **overrides):
    records = {
        "accounts": [account(1), account(2)],
        "deals": [deal(1, deal_id="A"), deal(2, deal_id="B", deal_stage="open")],
        "usage": [snapshot(1, "2026-04-30", storage=2.5), snapshot(2, "2026-04-30")],
    }
    return tables(spark, **records | overrides).by_name()


def collect_release_tables(spark, target: str) -> dict[str, list[str]]:
    release = Release(spark, target)
    table_names = set(release.names) - {"table_statistics"}
    return {
        name: sorted(map(repr, release.read(name).collect())) for name in table_names
    }


def test_constraint_report_counts_match_row_level_violations(spark, awkward_folder):
    staged = read_staged(spark, awkward_folder)
    expected_counts = Counter()
    for name, df in staged.items():
        failed_checks = constraints.find_failed_checks(df, name).collect()
        expected_counts.update((name, "check", row.rule) for row in failed_checks)
    for kind, violations, rule_col in [
        ("required", constraints.find_missing_values(staged), "column_name"),
        ("unique", constraints.find_duplicate_keys(staged), "key_name"),
        ("foreign_key", constraints.find_foreign_key_violations(staged), "column_name"),
    ]:
        expected_counts.update(
            (row.table_name, kind, row[rule_col]) for row in violations.collect()
        )
    report = {
        row[:3]: row[3] for row in constraints.constraint_report(staged).collect()
    }
    assert Counter(report) == expected_counts
    assert Counter(kind for _, kind, _ in report) == Counter(
        required=37, check=22, unique=6, foreign_key=3
    )


def test_defaults_apply_to_missing_columns_but_not_nulls(spark, tmp_path):
    tiers = builders.with_row_ids([TIERS[0] | {"capacity_threshold_pct": None}])
    folder = builders.write_input_folder(tmp_path, staged_tiers=tiers)
    accounts = builders.arrow_table(
        "staged_accounts", builders.with_row_ids([account(1)])
    )
    pq.write_table(
        accounts.drop_columns("account_status"), tmp_path / "staged_accounts.parquet"
    )
    missing = quality.check_required(spark, folder)
    assert_same_rows(missing, [("staged_tiers", 1, "capacity_threshold_pct")])
    assert read_staged(spark, folder)["accounts"].first().account_status == "active"


DEAL_CHANGES = [
    change(1, "A", "negotiation", "2026-05-09 10:00"),
    change(2, "B", "won", "2026-05-02 10:00", account_id=2, realized_price=12.06),
    change(3, "B", "demo", "2026-05-03 10:00"),
    change(4, "C", "won", "2026-05-04 10:00"),
    change(5, "C", " Lost ", "2026-05-04 10:00"),
    change(6, "D", "won", "2026-05-05 10:00", contract_end_date=None),
]


@pytest.mark.parametrize(
    "query",
    [
        governance.exception_log,
    ],
)
def test_rerun_on_same_target_is_idempotent(spark, small_folder, tmp_path, query):
    first_result = query(spark, small_folder, str(tmp_path)).collect()
    assert_same_rows(query(spark, small_folder, str(tmp_path)), first_result)


def test_dashboard_pages_reconcile_with_headline_totals(spark, small_folder, tmp_path):
    release = reporting.refresh_dashboard(
        Tables.from_folder(spark, small_folder), str(tmp_path)
    )
    pages = {name: release.read(name).toPandas() for name in release.names}
    headline = pages["headline"].iloc[0]
    for name in ("revenue_by_tier", "revenue_by_region"):
        assert pages[name].booked_acv.sum() == headline.booked_acv
    for name in ("overage_targets", "overage_by_region"):
        assert (
            pages[name].expansion_acv_opportunity.sum()
            == headline.expansion_acv_opportunity
        )
    net_movement = pages["mrr_movements_by_month"].drop(columns="month_end").sum().sum()
    assert (
        net_movement
        == pages["mrr_by_month"].net_mrr_change.sum()
        == headline.active_mrr
    )
    assert (
        len(pages["price_test_matrix"])
        == read_table(spark, small_folder, "tiers").count()
    )


def test_closed_loop_restart_after_failure_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    days = ["2026-02-28", "2026-03-31", "2026-04-30"]
    late_reading = reading(2, 1, "2026-05-01 08:00", api=7) | {
        "received_at": "2026-06-03 08:00"
    }
    folder = builders.write_input_folder(
        tmp_path / "input",
        accounts=[account(1)],
        tiers=TIERS,
        deals=[deal(1)],
        usage_snapshots=[snapshot(1, day, seats=30) for day in days],
        deal_changes=[change(1, "Z", "demo", "2026-06-01 10:00")] * 2,
        meter_readings=[
            reading(1, 1, "2026-05-20 08:00", seats=40, api=1500),
            late_reading,
        ],
    )
    target = str(tmp_path / "warehouse")
    original_publish = Release.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Release, "publish", lambda r: 1 / (r.number - 3) and original_publish(r)
        )
        loading.closed_loop_run(spark, folder, target)
    for _ in range(2):
        cycles = sorted(loading.closed_loop_run(spark, folder, target).collect())
        assert [row[2:] for row in cycles] == [
            (1, 3, 0, 100, 0, 0, 0),
            (1, 4, 1500, 100, 0, 1, 7200),
            (2, 4, 1507, 100, 600, 0, 0),
        ]
    assert Release(spark, target).read("exception_log").count() == 1
    assert (
        Release(spark, f"{target}/_dashboard")
        .read("headline")
        .first()
        .weighted_forecast
        == 600
    )
