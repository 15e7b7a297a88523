"""Find the accounts that have outgrown their contracts, rank them and propose deals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.columns import all_of, first_matching_label
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import is_open
from seatwise.functions.numeric import (
    MONEY,
    round_half_up,
    money_sum,
    to_percent,
    safe_divide,
    divide_half_up,
    round_to_whole_units,
)
from seatwise.operators import ranking, usage
from seatwise.operators.skew import broadcast_or_salted_join
from seatwise.policy import ExpansionPolicy
from seatwise.sources.scratch import materialise
from seatwise.sources.tables import Tables

# Worklist quartile labels, highest priority first.
PRIORITY_BANDS = (
    "P1 - contact this week",
    "P2 - this quarter",
    "P3 - monitor",
    "P4 - watchlist",
)

PROPOSAL_PREFIX = "SWEEP"

_INDEX_INPUTS = ("score", "momentum", "current_acv")
_ENTITLEMENT_COLUMNS = (
    "account_id",
    "account_status",
    "current_tier",
    "contracted_seats",
    "included_api_calls",
    "included_storage_gb",
    "capacity_threshold_pct",
    "annual_list_price_per_seat",
)


def _eligibility_conditions() -> dict[str, Column]:
    """Return the conditions an expansion candidate must meet, keyed by failure reason."""
    return {
        "not_active": usage.is_active(),
        "no_live_contract": F.col("contracted_seats") > 0,
        "short_history": F.col("oldest_needed").isNotNull(),
        "not_sustained": usage.is_at_capacity("score")
        & usage.is_at_capacity("previous_score"),
    }


def _get_latest_account_scores(
    snapshots: DataFrame, entitlements: DataFrame, policy: ExpansionPolicy
) -> DataFrame:
    """Return the latest scores and excess seat value per entitled account that has a snapshot."""
    recent_usage = usage.get_recent_usage(
        snapshots,
        latest=0,
        previous=1,
        trend_start=policy.momentum_lag,
        oldest_needed=policy.min_snapshots - 1,
    )
    score_sources = {
        "score": "latest",
        "previous_score": "previous",
        "trend_score": "trend_start",
    }
    momentum = F.zeroifnull(F.col("score") - F.col("trend_score"))
    excess_seats = usage.excess_seats("latest.active_seats", "contracted_seats")
    return (
        recent_usage.join(entitlements, "account_id")
        .withColumns(
            {
                name: usage.usage_score(F.col(source), policy)
                for name, source in score_sources.items()
            }
        )
        .withColumns(
            {
                "momentum": round_half_up(momentum, usage.SCORE_PLACES),
                "excess_seats": excess_seats,
                # The rate card only prices seats, so API and storage overage add no value.
                "opportunity": (
                    excess_seats * F.col("annual_list_price_per_seat")
                ).cast(MONEY),
            }
        )
    )


def find_expansion_candidates(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Return paying accounts with enough history whose last two snapshots were both at capacity."""
    account_scores = _get_latest_account_scores(
        tables.usage_snapshots, usage.entitlements(tables), policy
    )
    return account_scores.where(all_of(_eligibility_conditions().values()))


def _index_points(policy: ExpansionPolicy) -> Column:
    """Return the readiness index before dividing by the number of other candidates."""
    weighted_inputs = zip(policy.index_points, _INDEX_INPUTS)
    return sum(weight * F.col(f"{name}_below") for weight, name in weighted_inputs)


def rank_candidates(
    candidates: DataFrame, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Add ``readiness_index``, ``position``, ``band`` and ``running_opportunity``.

    The index is a weighted sum of an account's percent ranks among the candidates for score,
    momentum and contract value. Ties are broken by contract value, then by account ID.
    """
    index_tenths = divide_half_up(10 * _index_points(policy), F.col("row_count") - 1)
    scored = ranking.with_rows_below(
        materialise(candidates), _INDEX_INPUTS, spread_by="account_id"
    ).withColumn("readiness_index", F.zeroifnull(index_tenths) / 10)
    ranked = ranking.with_running_totals(
        scored,
        order=[F.desc("readiness_index"), F.desc("current_acv"), "account_id"],
        amounts={"position": F.lit(1), "running_opportunity": F.col("opportunity")},
    )
    band = ranking.tile_number(
        F.col("position"), F.col("row_count"), len(PRIORITY_BANDS)
    )
    return ranked.withColumn("band", band)


def with_recommended_actions(candidates: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the latest usage ratios, the ``binding_constraint`` and the ``recommended_action``."""
    next_tiers = tiers.select(
        (F.col("tier_rank") - 1).alias("tier_rank"),
        F.col("contract_tier").alias("next_tier"),
    )
    ratio_columns = {
        "seats": "seat_ratio",
        "api_calls": "api_ratio",
        "storage": "storage_ratio",
    }
    max_ratio = F.greatest(*ratio_columns.values())
    binding_constraint = first_matching_label(
        {label: F.col(name) == max_ratio for label, name in ratio_columns.items()}
    )
    exceeds_tier_seats = F.col("latest.active_seats") > F.col("included_seats")
    action = F.coalesce(
        F.when(exceeds_tier_seats, F.concat(F.lit("UPGRADE to "), "next_tier")),
        F.when(F.col("excess_seats") > 0, "SEAT EXPANSION"),
        F.when(
            max_ratio >= 1, F.concat(F.lit("CAPACITY OVERAGE - "), "binding_constraint")
        ),
        F.lit("PROACTIVE - approaching capacity"),
    )
    return (
        candidates.join(next_tiers, "tier_rank", "left")
        .withColumns(usage.usage_ratios(F.col("latest")))
        .withColumn("binding_constraint", binding_constraint)
        .withColumn("recommended_action", action)
    )


def _with_regional_rank(ranked: DataFrame) -> DataFrame:
    """Add ``rank_in_region`` by ranking the distinct readiness index values (at most 1,001)."""
    preceding_window = (
        Window.partitionBy("region")
        .orderBy(F.desc("readiness_index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(preceding_window)) + 1
    join_keys = ["region", "readiness_index"]
    ranks = (
        ranked.groupBy(*join_keys)
        .count()
        .select(*join_keys, rank.alias("rank_in_region"))
    )
    return broadcast_or_salted_join(ranked, ranks, join_keys, spread_by="account_id")


def expansion_worklist(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Return candidates in outreach order, with a recommended action and opportunity value."""
    candidates = with_recommended_actions(
        find_expansion_candidates(tables, policy), tables.tiers
    ).select(
        "account_id",
        "company_name",
        "industry",
        "region",
        "current_tier",
        "latest.recorded_date",
        "latest.active_seats",
        *_INDEX_INPUTS,
        "seat_ratio",
        "api_ratio",
        "storage_ratio",
        "binding_constraint",
        "contracted_seats",
        "excess_seats",
        "opportunity",
        "avg_discount",
        "next_renewal_date",
        "recommended_action",
    )
    ranked = rank_candidates(candidates, policy)
    return (
        _with_regional_rank(ranked)
        .orderBy("position")
        .select(
            "account_id",
            "company_name",
            "industry",
            "region",
            F.col("current_tier").alias("contract_tier"),
            F.col("recorded_date").alias("as_of_date"),
            F.col("readiness_index").alias("expansion_readiness_index"),
            F.element_at(F.lit(list(PRIORITY_BANDS)), F.col("band")).alias(
                "priority_band"
            ),
            "rank_in_region",
            "binding_constraint",
            to_percent("score").alias("utilisation_pct"),
            to_percent("seat_ratio").alias("seat_utilisation_pct"),
            to_percent("api_ratio").alias("api_utilisation_pct"),
            to_percent("storage_ratio").alias("storage_utilisation_pct"),
            to_percent("momentum").alias("momentum_qoq_pp"),
            F.col("active_seats").cast("bigint"),
            "contracted_seats",
            F.col("excess_seats").alias("seats_over_contracted"),
            round_to_whole_units("current_acv").alias("current_acv"),
            F.col("opportunity").alias("expansion_acv_opportunity"),
            to_percent(safe_divide("opportunity", "current_acv")).alias(
                "uplift_on_current_acv_pct"
            ),
            to_percent("avg_discount").alias("avg_discount_pct"),
            "next_renewal_date",
            "recommended_action",
            round_to_whole_units("running_opportunity").alias(
                "cumulative_acv_opportunity"
            ),
        )
    )


def summarise_priority_bands(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Return each priority band's account count, opportunity value and share of each total."""
    candidates = find_expansion_candidates(tables, policy)
    ranked = rank_candidates(
        candidates.select("account_id", *_INDEX_INPUTS, "opportunity"), policy
    )
    account_count = F.count("*")
    opportunity = money_sum("opportunity")
    return ranked.groupBy("band").agg(
        account_count.alias("account_count"),
        opportunity.alias("opportunity"),
        safe_divide(account_count, F.max("row_count")).alias("account_share"),
        safe_divide(opportunity, F.max("running_opportunity_total")).alias(
            "opportunity_share"
        ),
    )


def estimate_readiness(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Estimate the readiness index within a fraction of a point, using quantiles to avoid sorts."""
    candidates = find_expansion_candidates(tables, policy).select(
        "account_id", *_INDEX_INPUTS
    )
    readiness_index = F.zeroifnull(
        safe_divide(_index_points(policy), F.col("row_count") - 1)
    )
    return ranking.with_estimated_rows_below(
        materialise(candidates), _INDEX_INPUTS
    ).select("account_id", "current_acv", readiness_index.alias("readiness_index"))


def overage_worklist_gap(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Reconcile the dashboard's overage with the worklist's total, broken down by reason.

    The dashboard prices every excess seat recorded on the reporting date. The worklist prices
    only candidates' excess seats, but uses their latest snapshot regardless of its date.
    """
    failure_conditions = {
        reason: ~condition.eqNullSafe(True)
        for reason, condition in _eligibility_conditions().items()
    }
    is_current = F.col("latest.recorded_date") == date_literal(tables.snapshot_date)
    return (
        _get_latest_account_scores(
            tables.usage_snapshots, usage.entitlements(tables), policy
        )
        .where(F.col("opportunity") > 0)
        .withColumn(
            "reason", first_matching_label(failure_conditions, otherwise="qualified")
        )
        .groupBy("reason")
        .agg(
            F.count("*").alias("account_count"),
            money_sum("opportunity", where=is_current).alias("dashboard_acv"),
            money_sum("opportunity", where=F.col("reason") == "qualified").alias(
                "worklist_acv"
            ),
        )
        .withColumn("gap", (F.col("dashboard_acv") - F.col("worklist_acv")).cast(MONEY))
    )


def _prefilter_sweep_accounts(tables: Tables) -> DataFrame:
    """Return paying accounts with no open expansion whose latest usage may exceed contracted seats.

    If an account has no seat count on the reporting date, its all-time maximum is used as an upper
    bound. This needs no sort and leaves few accounts whose history must be sorted later.
    """
    active_seats = F.col("active_seats")
    is_current = F.col("recorded_date") == date_literal(tables.reporting_date)
    seats_upper_bound = F.coalesce(
        F.max(F.when(is_current, active_seats)), F.max(active_seats)
    ).alias("seats_at_most")
    open_expansions = tables.deals.where(
        is_open() & (F.col("deal_type") == "expansion")
    )
    return (
        usage.get_paying_accounts(tables)
        .join(
            tables.usage_snapshots.groupBy("account_id").agg(seats_upper_bound),
            "account_id",
        )
        .where(F.col("seats_at_most") > F.col("contracted_seats"))
        .join(
            open_expansions.select("account_id").distinct(), "account_id", "left_anti"
        )
        .select(*_ENTITLEMENT_COLUMNS)
    )


def propose_expansions(
    tables: Tables, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Propose one open deal covering the excess seats of each candidate with no open expansion.

    Deal IDs have the form ``SWEEP-<account>-<n>``, where ``n`` is the account's highest sequence
    number in the ledger plus one. The ID therefore never collides with an existing one, and is
    stable across reruns until the proposal is written to the ledger.
    """
    pattern = rf"^{PROPOSAL_PREFIX}-(-?\d+)-(\d{{1,18}})$"
    account_id, sequence_number = (
        F.regexp_extract("deal_id", pattern, group).try_cast("bigint")
        for group in (1, 2)
    )
    last_sequence_numbers = (
        tables.deals.where(F.col("deal_id").startswith(PROPOSAL_PREFIX))
        .groupBy(account_id.alias("account_id"))
        .agg(F.max(sequence_number).alias("last_serial"))
    )
    entitlements = materialise(_prefilter_sweep_accounts(tables))
    join_keys = ["account_id"]
    snapshots = broadcast_or_salted_join(
        tables.usage_snapshots,
        entitlements.select(*join_keys),
        join_keys,
        "recorded_date",
        "left_semi",
    )
    deal_id = F.format_string(
        f"{PROPOSAL_PREFIX}-%d-%d", "account_id", F.zeroifnull("last_serial") + 1
    )
    return (
        _get_latest_account_scores(snapshots, entitlements, policy)
        .where(all_of(_eligibility_conditions().values()) & (F.col("excess_seats") > 0))
        .join(last_sequence_numbers, "account_id", "left")
        .select(
            "account_id",
            deal_id.alias("deal_id"),
            F.col("current_tier").alias("contract_tier"),
            F.lit("expansion").alias("deal_type"),
            F.lit("open").alias("deal_stage"),
            F.col("excess_seats").alias("contracted_seats"),
            F.col("opportunity").alias("list_price"),
            F.col("latest.recorded_date").alias("as_of_date"),
        )
    )
