"""Tests for approval limits and deal stage history on skewed change feeds."""

import pytest

from seatwise.operators import changes, governance, history
from seatwise.plans.definitions import sql_definitions
from seatwise.sources.tables import read_table
from tests.builders import TIERS, account, change, deal, make_df
from tests.comparison import assert_matches_sql
from tests.event_log import recorded


def test_approval_limits_are_inclusive_and_independent_of_margin_floor(spark):
    expected = {
        (900_000, 0): ("Account Executive", False),
        (899_999, 0): ("Sales Manager", False),
        (700_000, 0): ("VP Revenue", False),
        (690_000, 690_000): ("CFO", True),
        (1_000_000, 550_000): ("Account Executive", False),
        (1_000_000, 550_001): ("Account Executive", True),
    }
    deals = [
        deal(price=net, list_price=1_000_000, unit_cost=cost) for net, cost in expected
    ]
    routed = governance.with_approval_routing(make_df(spark, "deals", deals)).collect()
    assert {
        (r.realized_price, r.unit_cost): (r.approver, r.escalate) for r in routed
    } == expected


def test_discount_quantiles_are_within_rank_tolerance(
    spark, large_folder, awkward_folder
):
    for folder in (large_folder, awkward_folder):
        deals = read_table(spark, folder, "deals")
        won_df = governance.with_approval_routing(
            deals.where("deal_stage = 'closed_won'")
        )
        discounts_df = won_df.selectExpr(
            "contract_tier", "trunc(close_date, 'quarter') q", "discount_pct"
        )
        grouped_discounts = (
            discounts_df.toPandas().groupby(["contract_tier", "q"]).discount_pct
        )
        estimates = governance.estimate_discount_quantiles(
            deals.repartition(5)
        ).collect()
        assert len(estimates) == grouped_discounts.ngroups
        for row in estimates:
            values = grouped_discounts.get_group(row[:2])
            assert (row.deals_won, row.max_discount) == (len(values), values.max())
            for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
                min_rank = (values < estimate).sum() + 1
                max_rank = (values <= estimate).sum()
                tolerance = 0.002 * len(values) + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )


@pytest.mark.parametrize("partitions", ["2", "64"])
def test_range_partitioning_hot_keys_preserves_stage_history(
    spark, awkward_folder, as_on_a_cluster, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    table_names = ("deal_changes", "accounts", "tiers")
    inputs = [read_table(spark, awkward_folder, name) for name in table_names]
    intervals = history.build_stage_history(
        changes.validate_changes(*inputs), min_hot_edits=0
    )
    assert_matches_sql(
        intervals, sql_definitions()["deal_stage_history"], awkward_folder
    )


def test_large_feed_scales_beyond_configured_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("seatwise.frames.ROWS_PER_TASK", 100)
    changes_df = make_df(
        spark, "deal_changes", [change(n, f"D{n // 2}", "demo") for n in range(2000)]
    )
    lookup_dfs = make_df(spark, "accounts", [account(1)]), make_df(
        spark, "tiers", TIERS
    )
    with recorded(spark) as run:
        intervals = history.build_stage_history(
            changes.validate_changes(changes_df, *lookup_dfs)
        ).collect()
    assert [interval.change_count for interval in intervals] == [2] * 1000
    assert run.largest_shuffle_read() < 200


def test_validate_changes_accepts_custom_stage_mapping(spark):
    changes_df = make_df(
        spark, "deal_changes", [change(1, "A", "Signed"), change(2, "A", "won")]
    )
    lookup_dfs = make_df(spark, "accounts", [account(1)]), make_df(
        spark, "tiers", TIERS
    )
    validated_df = changes.validate_changes(
        changes_df, *lookup_dfs, stages={"signed": "closed_won"}
    )
    assert [row.outcome for row in validated_df.orderBy("change_seq").collect()] == [
        "valid",
        "unknown_stage",
    ]
