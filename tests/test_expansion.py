"""Tests for the expansion worklist and proposal job using hand-calculated examples."""

from seatwise.jobs import feeds
from seatwise.operators import expansion, usage
from seatwise.plans import expansion as ready_made
from seatwise.plans.definitions import sql_definitions
from seatwise.policy import ExpansionPolicy
from seatwise.sources.store import Release
from tests.builders import account, deal, snapshot, tables
from tests.comparison import connect
from tests.event_log import recorded

MONTH_ENDS = ["2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30"]

# Account ID -> (contracted seats, active seats, API calls out of 1,000, storage out of 100).
STEADY_USAGE = {
    1: (20, 30, 1000, 100),
    2: (10, 12, 800, 80),
    3: (10, 8, 1200, 80),
    4: (20, 17, 850, 85),
}


def make_steady_usage_dataset(profiles=STEADY_USAGE) -> dict[str, list[dict]]:
    return {
        "accounts": [account(account_id) for account_id in profiles],
        "deals": [
            deal(account_id, 240 * n, contracted_seats=n)
            for account_id, (n, *_) in profiles.items()
        ],
        "usage": [
            snapshot(account_id, day, *profiles[account_id][1:])
            for account_id in profiles
            for day in MONTH_ENDS
        ],
    }


def test_worklist_has_expected_values_and_order(spark):
    worklist = expansion.expansion_worklist(
        tables(spark, **make_steady_usage_dataset())
    ).collect()
    assert [row.account_id for row in worklist] == [1, 2, 4, 3]
    assert [row.expansion_readiness_index for row in worklist] == [
        66.7,
        33.3,
        16.7,
        16.7,
    ]
    assert [row.priority_band for row in worklist] == list(expansion.PRIORITY_BANDS)
    assert [row.rank_in_region for row in worklist] == [1, 2, 3, 3]
    assert [row.binding_constraint for row in worklist] == [
        "seats",
        "seats",
        "seats",
        "api_calls",
    ]
    assert [row.cumulative_acv_opportunity for row in worklist] == [
        2400,
        2880,
        2880,
        2880,
    ]
    assert [row.recommended_action for row in worklist] == [
        "UPGRADE to Growth",
        "SEAT EXPANSION",
        "PROACTIVE - approaching capacity",
        "CAPACITY OVERAGE - api_calls",
    ]


def test_worklist_gap_reports_each_exclusion_reason(spark):
    records = make_steady_usage_dataset(dict.fromkeys(range(1, 6), STEADY_USAGE[1]))
    records["accounts"][1] |= {"account_status": "churned", "churn_date": "2024-06-30"}
    records["deals"][2]["contract_end_date"] = "2024-06-30"
    records["usage"][18] |= {"active_seats": 1}
    del records["usage"][12]
    gap = expansion.overage_worklist_gap(tables(spark, **records)).collect()
    reasons = [
        "no_live_contract",
        "not_active",
        "not_sustained",
        "qualified",
        "short_history",
    ]
    assert sorted((row.reason, row.account_count) for row in gap) == [
        (r, 1) for r in reasons
    ]


def test_threshold_is_inclusive_and_single_candidate_has_zero_index(spark):
    dataset = tables(spark, **make_steady_usage_dataset({1: (20, 19, 950, 55)}))
    (row,) = expansion.expansion_worklist(dataset).collect()
    assert (row.utilisation_pct, row.expansion_readiness_index) == (85.0, 0.0)


def test_insufficient_history_for_momentum_ranks_as_steady_usage(spark):
    records = make_steady_usage_dataset()
    del records["usage"][:2]
    policy = ExpansionPolicy(min_snapshots=2)
    worklist = expansion.expansion_worklist(tables(spark, **records), policy).collect()
    assert [row.expansion_readiness_index for row in worklist] == [
        66.7,
        33.3,
        16.7,
        16.7,
    ]


def test_missing_month_resets_breach_streak(spark):
    records = make_steady_usage_dataset({1: STEADY_USAGE[1]})
    del records["usage"][1]
    months = (
        usage.compute_breach_streaks(tables(spark, **records))
        .orderBy("month_start")
        .collect()
    )
    assert [row.months_running for row in months] == [1, 1, 2]


def test_cumulative_acv_is_non_decreasing(spark, sample_folder, as_on_a_cluster):
    worklist = ready_made.expansion_worklist(spark, sample_folder).collect()
    totals = [row.cumulative_acv_opportunity for row in worklist]
    assert len(totals) > 100 and totals == sorted(totals)


def test_approximate_readiness_index_is_within_tolerance(
    spark, large_folder, awkward_folder
):
    for folder in (large_folder, awkward_folder):
        worklist = connect(folder).sql(sql_definitions()["expansion_worklist"])
        exact = dict(
            worklist.select("account_id", "expansion_readiness_index").fetchall()
        )
        estimates = ready_made.readiness_index_approx(spark, folder).collect()
        assert sorted(row.account_id for row in estimates) == sorted(exact)
        assert (
            max(abs(row.readiness_index - exact[row.account_id]) for row in estimates)
            < 0.2
        )


def test_proposals_are_idempotent_and_reissued_only_after_closing(spark, tmp_path):
    records = make_steady_usage_dataset()
    target = str(tmp_path)

    def publish_proposals() -> list[tuple]:
        proposals = feeds.publish_expansion_proposals(tables(spark, **records), target)
        return sorted(
            map(tuple, proposals.select("deal_id", "contracted_seats").collect())
        )

    assert (
        publish_proposals()
        == publish_proposals()
        == [("SWEEP-1-1", 10), ("SWEEP-2-1", 2)]
    )
    assert Release(spark, target).read("crm_proposals").count() == 2

    records["deals"] += [
        deal(1, deal_id="SWEEP-1-1", deal_type="expansion", deal_stage="open"),
        deal(2, deal_id="SWEEP-2-1", deal_type="expansion", deal_stage="closed_lost"),
    ]
    assert publish_proposals() == [("SWEEP-2-2", 2)]
    assert Release(spark, target).read("crm_proposals").count() == 3
    assert Release(spark, target).read("exception_log").count() == 2


def test_proposals_crm_and_exception_log_stay_consistent_across_runs(spark, tmp_path):
    days = ["2026-01-31", "2026-02-28", "2026-03-31", "2026-04-30"]
    deals = [deal(1)]
    snapshots = [snapshot(1, day, seats=30) for day in days]

    def publish_proposals() -> list[list[tuple]]:
        open_proposals = feeds.publish_expansion_proposals(
            tables(spark, [account(1)], deals, snapshots), str(tmp_path)
        )
        release = Release(spark, str(tmp_path))
        proposal_dfs = [open_proposals, release.read("crm_proposals")]
        output_dfs = [
            df.select("deal_id", "contracted_seats", "list_price")
            for df in proposal_dfs
        ]
        output_dfs.append(release.read("exception_log").select("ref_id", "amount"))
        return [sorted(df.collect()) for df in output_dfs]

    initial = ("SWEEP-1-1", 20, 4800)
    updated = ("SWEEP-1-1", 80, 19200)
    reissued = ("SWEEP-1-2", 85, 20400)
    assert publish_proposals() == [[initial], [initial], [(1, 4800)]]
    snapshots.append(snapshot(1, "2026-05-31", seats=90))
    assert publish_proposals() == [[updated], [updated], [(1, 19200)]]
    snapshots.append(snapshot(1, "2026-06-30", seats=95))
    deals.append(
        deal(1, deal_id="SWEEP-1-1", deal_type="expansion", deal_stage="closed_lost")
    )
    assert (
        publish_proposals()
        == publish_proposals()
        == [[reissued], [updated, reissued], [(1, 20400)]]
    )


def test_propose_expansions_sorts_history_only_for_seat_overage_candidates(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    seats = {account_id: [5] * 5 for account_id in range(300)}
    seats |= {
        1: [5, 5, 30, 30, 30],
        2: [5, 30, 30, 40],
        3: [30] * 4 + [10],
        4: [30, 30, 30, 10],
    }
    history = [
        snapshot(account_id, day, active_seats, 1000, 100)
        for account_id, series in seats.items()
        for day, active_seats in zip(["2024-02-29", *MONTH_ENDS], series)
    ]
    dataset = tables(spark, map(account, seats), map(deal, seats), history)
    with recorded(spark) as run:
        proposals = expansion.propose_expansions(dataset).collect()
    assert {row.account_id: row.contracted_seats for row in proposals} == {1: 20, 2: 30}
    assert run.largest_shuffle_read() < 1000 < len(history)
