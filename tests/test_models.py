"""Tests for estimators against brute-force implementations and for models on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatwise import Tables
from seatwise.models import (
    bootstrap,
    churn,
    demand,
    raking,
    seat_forecast,
    win_probability,
)
from tests.builders import (
    account,
    add_months,
    deal,
    make_df,
    month_end,
    snapshot,
    tables,
)
from tests.comparison import assert_same_rows, connect


def load_labelled_deals(folder: str) -> pd.DataFrame:
    sql = """
        SELECT account_id, contract_tier, deal_type, industry, region, employee_count,
               pricing_variant = 'test' AS tested, deal_stage = 'closed_won' AS won,
               if(won, contracted_seats, 0)::DOUBLE AS seats,
               if(won, realized_price, 0)::DOUBLE AS acv,
               if(won, realized_price - unit_cost, 0)::DOUBLE AS margin
        FROM deals JOIN accounts USING (account_id) WHERE pricing_variant <> 'not_in_test'
        ORDER BY deal_id
    """
    return connect(folder).sql(sql).df()


def compute_elasticities(deals: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the stratified elasticity for each row of per-deal weights."""
    repriced_acv = control_acv = adjusted_test_seats = control_seats = 0
    for deal_type in deals.deal_type.unique():
        amounts = deals.assign(n=1.0)[["n", "seats", "acv"]].to_numpy()
        (n_c, seats_c, acv_c), (n_t, seats_t, acv_t) = (
            (
                weights
                @ (amounts * ((deals.deal_type == deal_type) & arm).to_numpy()[:, None])
            ).T
            for arm in (~deals.tested, deals.tested)
        )
        has_both_arms = (seats_c > 0) & (seats_t > 0)
        repriced_acv += has_both_arms * seats_c * acv_t / np.maximum(seats_t, 1)
        adjusted_test_seats += has_both_arms * n_c * seats_t / np.maximum(n_t, 1)
        control_acv = control_acv + has_both_arms * acv_c
        control_seats = control_seats + has_both_arms * seats_c
    return (adjusted_test_seats / control_seats - 1) / (repriced_acv / control_acv - 1)


def test_bootstrap_interval_matches_resampling_accounts_with_replacement(
    spark, sample_folder
):
    deals_df = Tables.from_folder(spark, sample_folder).deals
    actual = {
        row.contract_tier: row
        for row in bootstrap.bootstrap_elasticity(deals_df).collect()
    }
    for tier, deals in load_labelled_deals(sample_folder).groupby("contract_tier"):
        account_idx, accounts = pd.factorize(deals.account_id)
        count, row = len(accounts), actual[tier]
        draws = np.random.default_rng(0).multinomial(count, [1 / count] * count, 20_000)
        low, high = np.percentile(
            compute_elasticities(deals, draws[:, account_idx] * 1.0), [2.5, 97.5]
        )
        assert row.account_count == count
        assert row.elasticity == pytest.approx(
            compute_elasticities(deals, np.ones((1, len(deals))))[0]
        )
        assert (row.ci_lo, row.ci_hi) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )
    assert_same_rows(
        bootstrap.bootstrap_elasticity(deals_df.repartition(7)), actual.values()
    )


def test_bootstrap_interval_is_null_for_small_samples(
    spark, awkward_folder, as_on_a_cluster
):
    rows = bootstrap.bootstrap_elasticity(
        Tables.from_folder(spark, awkward_folder).deals
    ).collect()
    assert len(rows) == 3
    assert all(
        row.elasticity is not None and row.ci_lo is row.ci_hi is None for row in rows
    )


@pytest.mark.parametrize("max_cells", [raking.MAX_CELLS_WITHOUT_SHUFFLE, 0])
def test_cell_level_raking_matches_deal_level_raking(spark, awkward_folder, max_cells):
    expected = []
    for tier, deals in load_labelled_deals(awkward_folder).groupby("contract_tier"):
        control = deals[~deals.tested]
        test = deals[deals.tested]
        weight = pd.Series(1.0, test.index)
        for margin in ["industry", "region", "deal_type"] * 10:
            target_counts = test[margin].map(control[margin].value_counts())
            weight = (
                weight * target_counts / weight.groupby(test[margin]).transform("sum")
            ).fillna(0)
        margin, seats = np.average(test[["margin", "seats"]], axis=0, weights=weight)
        effective_sample_size = weight.sum() ** 2 / (weight**2).sum()
        seat_change = seats / control.seats.mean() - 1
        expected.append(
            (tier, control.margin.mean(), margin, seat_change, effective_sample_size)
        )
    dataset = Tables.from_folder(spark, awkward_folder)
    raked = raking.raked_price_test(
        dataset.deals, dataset.accounts, max_cells_without_shuffle=max_cells
    )
    assert_same_rows(raked, expected)


def test_raking_returns_nulls_when_arms_do_not_overlap(spark):
    accounts = [account(1), account(2, region="South")]
    deals = [deal(1, pricing_variant="control"), deal(2, pricing_variant="test")]
    deals.append(deal(1, pricing_variant="test", contract_tier="Growth"))
    dataset = tables(spark, accounts, deals)
    raked = raking.raked_price_test(dataset.deals, dataset.accounts)
    assert_same_rows(raked, [("Starter", 1200.0, None, None, None)])


def test_demand_fit_matches_least_squares(spark, sample_folder, awkward_folder):
    for folder in (sample_folder, awkward_folder):
        expected = []
        for tier, won in (
            load_labelled_deals(folder).query("won").groupby("contract_tier")
        ):
            predictors = [won.won, won.tested, won.deal_type == "new_business"]
            design = np.column_stack([*predictors, np.log(won.employee_count)])
            responses = np.log(np.column_stack([won.seats, won.acv / won.seats]))
            _, (quantity_coef, price_coef), _, (headcount_coef, _) = np.linalg.lstsq(
                design, responses
            )[0]
            expected.append(
                (
                    tier,
                    len(won),
                    quantity_coef,
                    price_coef,
                    headcount_coef,
                    quantity_coef / price_coef,
                )
            )
        dataset = Tables.from_folder(spark, folder)
        assert_same_rows(
            demand.fit_demand_curve(dataset.deals, dataset.accounts), expected
        )


def test_demand_fit_handles_singular_design_and_constant_price(spark):
    def make_deals(tier: str, is_new) -> list[dict]:
        return [
            deal(
                account_id,
                70 * account_id,
                contracted_seats=account_id,
                contract_tier=tier,
            )
            | {"pricing_variant": "test" if account_id % 2 else "control"}
            | {"deal_type": "new_business" if is_new(account_id) else "expansion"}
            for account_id in range(1, 10)
        ]

    deals = make_deals("Starter", lambda account_id: account_id % 2) + make_deals(
        "Growth", lambda account_id: True
    )
    deals += make_deals("Enterprise", lambda account_id: account_id % 3)
    dataset = tables(
        spark, [account(n, employee_count=n * n + 1) for n in range(1, 10)], deals
    )
    fits = {
        row[0]: row[2:]
        for row in demand.fit_demand_curve(dataset.deals, dataset.accounts).collect()
    }
    assert fits["Starter"] == fits["Growth"] == (None, None, None, None)
    assert fits["Enterprise"][1] == pytest.approx(0) and fits["Enterprise"][3] is None


def compute_relative_mse(
    scored: pd.DataFrame, label_col: str, prediction_col: str
) -> float:
    assert scored[prediction_col].between(0, 1).all()
    train, test = (scored[scored.fold == fold] for fold in ("train", "test"))
    y_true = test[label_col].astype(float)
    base_rate = train[label_col].astype(float).mean()
    return ((y_true - test[prediction_col]) ** 2).mean() / (
        (y_true - base_rate) ** 2
    ).mean()


def test_win_model_beats_base_rate_without_label_leakage(spark, sample_folder):
    dataset = Tables.from_folder(spark, sample_folder)
    scored = win_probability.predict_win_probabilities(dataset)
    assert compute_relative_mse(scored.toPandas(), "won", "predicted_probability") < 0.9

    is_holdout = F.col("close_date") > F.lit(add_months(dataset.reporting_date, -6))
    masked_stage = F.when(is_holdout, "closed_lost").otherwise(F.col("deal_stage"))
    masked_deals = dataset.deals.withColumn("deal_stage", masked_stage).repartition(3)
    masked_dataset = Tables.from_frames(**dataset.by_name() | {"deals": masked_deals})
    rescored = win_probability.predict_win_probabilities(masked_dataset)
    assert_same_rows(
        *(df.select("deal_id", "predicted_probability") for df in (rescored, scored))
    )


def test_win_model_scores_every_deal_in_edge_case_data(spark, awkward_folder):
    scored = win_probability.predict_win_probabilities(
        Tables.from_folder(spark, awkward_folder)
    )
    expected_sql = """
        SELECT deal_id, CASE WHEN deal_stage = 'open' THEN 'score'
                             WHEN close_date <= DATE '2024-09-15' THEN 'train' ELSE 'test' END,
               nullif(deal_stage, 'open') = 'closed_won', true, deal_stage = 'open'
        FROM deals
    """
    checks = [F.col("predicted_probability").between(0, 1), F.isnotnull("expected_acv")]
    actual = scored.select("deal_id", "fold", "won", *checks)
    assert_same_rows(actual, connect(awkward_folder).sql(expected_sql).fetchall())


def test_churn_model_beats_base_rate(spark, sample_folder, large_folder):
    for folder in (sample_folder, large_folder):
        scored = churn.predict_churn(Tables.from_folder(spark, folder)).toPandas()
        assert compute_relative_mse(scored, "churned", "churn_probability") < 0.93


def test_churn_labels_and_folds_on_edge_case_data(spark, awkward_folder):
    expected_sql = """
        SELECT DISTINCT account_id, contract_end_date AS day,
            CASE WHEN day <= DATE '2024-09-15' THEN 'train'
                 WHEN day <= DATE '2025-03-15' THEN 'test' ELSE 'score' END AS fold,
            if(fold = 'score', NULL, NOT EXISTS (
                FROM deals other WHERE other.account_id = deals.account_id
                AND other.contract_start_date <= deals.contract_end_date
                AND other.contract_end_date > deals.contract_end_date)),
            true
        FROM deals WHERE deal_stage = 'closed_won'
    """
    scored = churn.predict_churn(Tables.from_folder(spark, awkward_folder))
    actual = scored.withColumn(
        "churn_probability", F.col("churn_probability").between(0, 1)
    )
    assert_same_rows(actual, connect(awkward_folder).sql(expected_sql).fetchall())


def test_churn_model_uses_only_data_before_expiry_date(spark, sample_folder):
    dataset = Tables.from_folder(spark, sample_folder)
    cutoff = F.lit(month_end(add_months(dataset.reporting_date, -3)))
    # A snapshot for a dummy account keeps the reporting date, and therefore the folds, unchanged.
    sentinel_df = make_df(
        spark, "usage_snapshots", [snapshot(-1, dataset.reporting_date)]
    )
    earlier_snapshots = dataset.usage_snapshots.where(F.col("recorded_date") < cutoff)
    truncated_dfs = dataset.by_name() | {
        "deals": dataset.deals.where(F.col("contract_start_date") < cutoff),
        "usage_snapshots": earlier_snapshots.union(sentinel_df),
    }
    assert_same_rows(
        *(
            churn.predict_churn(inputs)
            .where(F.col("expiry_date") <= cutoff)
            .drop("churned")
            for inputs in (Tables.from_frames(**truncated_dfs), dataset)
        )
    )


def test_seat_forecast_beats_naive_baseline_without_data_leakage(spark, sample_folder):
    dataset = Tables.from_folder(spark, sample_folder)
    backtest = seat_forecast.forecast_seats(dataset).where("fold = 'backtest'")
    eval_pdf = backtest.dropna().toPandas()
    errors = (
        eval_pdf[["forecast_seats", "last_seats"]]
        .sub(eval_pdf.actual_seats, axis=0)
        .abs()
        .sum()
    )
    assert len(eval_pdf) >= 500 and errors.forecast_seats < 0.9 * errors.last_seats

    is_holdout = F.col("recorded_date") > F.lit(
        month_end(add_months(dataset.reporting_date, -3))
    )
    masked_seats = F.when(is_holdout, 1).otherwise(F.col("active_seats"))
    masked_snapshots = dataset.usage_snapshots.withColumn("active_seats", masked_seats)
    masked_dataset = Tables.from_frames(usage_snapshots=masked_snapshots)
    masked_backtest = seat_forecast.forecast_seats(masked_dataset).where(
        "fold = 'backtest'"
    )
    assert_same_rows(
        masked_backtest.drop("actual_seats"), backtest.drop("actual_seats")
    )


def test_seat_forecast_handles_zeros_spikes_short_histories_and_missing_snapshots(
    spark,
):
    days = [month_end(date(2024, month, 1)) for month in range(1, 7)] + [
        date(2024, 7, 15)
    ]
    histories = {
        1: [0] * 7,
        2: [10] * 6 + [900],
        3: [None] * 4 + [5] * 3,
        4: [8] * 4 + [None] * 3,
    }
    usage = [
        snapshot(account_id, day, seats)
        for account_id, history in histories.items()
        for day, seats in zip(days, history)
        if seats is not None
    ]
    july = date(2024, 7, 31)
    october = date(2024, 10, 31)
    assert_same_rows(
        seat_forecast.forecast_seats(tables(spark, usage=usage)),
        [
            ("backtest", 1, july, 0, None, 0.0),
            ("backtest", 2, july, 10, None, 10.0),
            ("backtest", 4, july, 8, None, 8.0),
            ("future", 1, october, 0, None, 0.0),
            ("future", 2, october, 900, None, 10.0),
        ],
    )


def test_win_model_learns_rarest_industry_at_high_cardinality(spark):
    accounts = [account(n, industry=f"Industry {n}") for n in range(200)]
    closed_deals = [
        deal(n, deal_stage=s)
        for n in range(199)
        for s in ["closed_won", "closed_lost"] * 8
    ]
    closed_deals += [deal(199, deal_stage="closed_lost") for _ in range(10)]
    open_deals = [deal(n, deal_id=f"open {n}", deal_stage="open") for n in (0, 199)]
    dataset = tables(
        spark, accounts, closed_deals + open_deals, [snapshot(0, "2026-06-30")]
    )
    scored = (
        win_probability.predict_win_probabilities(dataset)
        .where("fold = 'score'")
        .orderBy("deal_id")
    )
    common_prob, rare_prob = (row.predicted_probability for row in scored.collect())
    assert common_prob == pytest.approx(0.5, abs=0.03) and rare_prob < 0.2
