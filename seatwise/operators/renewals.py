"""Relationships between an account's contracts: expiries, renewals, chains and expansions.

Contracts can be heavily skewed towards one account, so these operators avoid pairwise contract
comparisons. They pre-aggregate to one row per account and date, which bounds the rows per account
by the number of distinct dates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.frames import first_row_per_key, stack, sum_by
from seatwise.functions.columns import count_below, first_matching_label
from seatwise.functions.dates import date_literal
from seatwise.functions.deals import (
    ARMS,
    RENEWING_TYPES,
    entry_order,
    in_price_test,
    is_contract,
    is_ever_live,
    is_won,
)
from seatwise.functions.numeric import money_sum, safe_divide
from seatwise.operators.skew import salted_join
from seatwise.policy import PriceTestDesign
from seatwise.sources.tables import Tables

_TERM_COLUMNS = ("contract_start_date", "contract_end_date")

# Upper bound on the number of distinct dates in years 1 to 9999.
_MAX_DATES = 2**22 - 1


def _is_renewal_type() -> Column:
    return F.col("deal_type").isin(*RENEWING_TYPES)


def _is_expansion() -> Column:
    return F.col("deal_type") == "expansion"


def _is_base_contract() -> Column:
    return is_ever_live() & ~_is_expansion()


def compute_renewal_outcomes(tables: Tables) -> DataFrame:
    """Compute expiring and renewed contract value per month and region.

    An expiry is matched to the account's renewals and upgrades that start on the same day. The
    renewal rate is null for months that are incomplete as of the reporting date.
    """
    won_deals = tables.deals.where(is_won())
    price = F.col("realized_price")
    expiries = won_deals.select(
        "account_id", F.col("contract_end_date").alias("day"), price.alias("expiring")
    )
    renewals = won_deals.where(_is_renewal_type()).select(
        "account_id", F.col("contract_start_date").alias("day"), price.alias("renewed")
    )
    daily_totals = sum_by(
        stack([expiries, renewals]).dropna(subset="day"), ["account_id", "day"]
    )
    is_month_complete = F.last_day("month_start") <= date_literal(tables.reporting_date)
    return (
        daily_totals.dropna(subset="expiring")
        .join(tables.accounts, "account_id")
        .groupBy(F.trunc("day", "month").alias("month_start"), "region")
        .agg(
            F.count("*").alias("expiries"),
            money_sum("expiring").alias("expiring_acv"),
            F.count("renewed").alias("renewed_expiries"),
            money_sum("renewed").alias("renewed_acv"),
        )
        .withColumn(
            "renewal_rate",
            F.when(is_month_complete, safe_divide("renewed_acv", "expiring_acv")),
        )
    )


def _aggregate_expiries_by_arm(tables: Tables) -> DataFrame:
    """Aggregate each arm's expiries by tier and deal type.

    Returns the due, pending and renewed counts, and the due and lost ACV.
    """
    won_deals = tables.deals.where(is_won())
    expiry_date = F.col("contract_end_date").alias("day")
    expiries = (
        won_deals.where(in_price_test() & F.isnotnull("contract_end_date"))
        .groupBy(
            "account_id", expiry_date, "contract_tier", "deal_type", "pricing_variant"
        )
        .agg(F.sum("realized_price").alias("acv"))
    )
    renewal_starts = won_deals.where(_is_renewal_type()).select(
        "account_id", F.col("contract_start_date").alias("day")
    )
    renewal_flags = renewal_starts.distinct().withColumn("renewed", F.lit(True))

    is_due = (F.col("day") <= date_literal(tables.reporting_date)).eqNullSafe(True)
    is_renewed = F.isnotnull("renewed")
    arm_conditions = {arm: F.col("pricing_variant") == arm for arm in ARMS}
    count_conditions = {
        "due": is_due,
        "pending": ~is_due,
        "renewed": is_due & is_renewed,
    }
    acv_conditions = {"due_acv": is_due, "lost_acv": is_due & ~is_renewed}
    agg_exprs = [
        agg_func(condition & in_arm).alias(f"{arm}_{name}")
        for agg_func, conditions in [
            (F.count_if, count_conditions),
            (partial(money_sum, "acv"), acv_conditions),
        ]
        for name, condition in conditions.items()
        for arm, in_arm in arm_conditions.items()
    ]
    flagged_expiries = expiries.join(renewal_flags, ["account_id", "day"], "left")
    return flagged_expiries.groupBy("contract_tier", "deal_type").agg(*agg_exprs)


def compare_renewals_by_arm(tables: Tables, z: float = PriceTestDesign.z) -> DataFrame:
    """Compute each arm's renewal rate per tier, and the difference with its confidence interval.

    Rates are stratified by deal type and weighted by the control arm's mix, using only deal types
    that have expiries due in both arms.
    """
    strata = _aggregate_expiries_by_arm(tables)
    weight = F.when(
        F.least("control_due", "test_due") > 0, F.col("control_due").cast("double")
    )
    stratum_rates = {arm: safe_divide(f"{arm}_renewed", f"{arm}_due") for arm in ARMS}
    weighted_rates = {
        arm: F.sum(weight * rate) / F.sum(weight) for arm, rate in stratum_rates.items()
    }
    variance = sum(
        safe_divide(rate * (1 - rate), f"{arm}_due")
        for arm, rate in stratum_rates.items()
    )
    gap_pp = 100 * (weighted_rates["test"] - weighted_rates["control"])
    margin_of_error = (
        100 * z * F.sqrt(F.sum(weight * weight * variance)) / F.sum(weight)
    )
    return strata.groupBy("contract_tier").agg(
        *[F.sum(name).cast(dtype).alias(name) for name, dtype in strata.dtypes[2:]],
        *[rate.alias(f"{arm}_renewal_rate") for arm, rate in weighted_rates.items()],
        gap_pp.alias("gap_pp"),
        (gap_pp - margin_of_error).alias("gap_lo_pp"),
        (gap_pp + margin_of_error).alias("gap_hi_pp"),
    )


def _find_predecessor_candidates(base_contracts: DataFrame) -> DataFrame:
    """Find the candidate predecessor contract and its chain root for each account and end date.

    Only these contracts can be predecessors, and an account has at most one per day. They are
    collected into an array sorted by date, each with a pointer to its own predecessor. Roots are
    resolved by pointer jumping, so ``n`` iterations cover chains of ``2**n`` links.
    """
    candidates = first_row_per_key(
        base_contracts, ["account_id", "end"], "entry", "deal_id"
    )
    link = F.struct("end", "continues_from", "deal_id", "start", "seat_price")
    links_by_account = candidates.groupBy("account_id").agg(
        F.sort_array(F.collect_list(link)).alias("links")
    )
    links, end_dates = F.col("links"), F.col("ends")

    def build_pointer(target: Column, length: Column) -> Column:
        return F.struct(target.alias("target"), length.alias("length"))

    def init_pointer(contract: Column, index: Column) -> Column:
        predecessor_index = count_below(
            end_dates, contract["continues_from"], _MAX_DATES
        )
        has_predecessor = (
            F.get(end_dates, predecessor_index) == contract["continues_from"]
        )
        return F.when(
            has_predecessor, build_pointer(predecessor_index, F.lit(1))
        ).otherwise(build_pointer(index, F.lit(0)))

    def jump_pointers(pointers: Column, _iteration: Column) -> Column:
        def advance(pointer: Column) -> Column:
            next_pointer = F.get(pointers, pointer["target"])
            return build_pointer(
                next_pointer["target"], pointer["length"] + next_pointer["length"]
            )

        return F.transform(pointers, advance)

    def build_candidate(contract: Column, root_pointer: Column) -> Column:
        return F.struct(
            contract["end"].alias("continues_from"),
            contract["deal_id"].alias("previous_deal_id"),
            F.get(links, root_pointer["target"]).alias("root"),
            (root_pointer["length"] + 1).alias("depth"),
        )

    iterations = F.sequence(F.lit(0), F.floor(F.log2(F.size(links))))
    root_pointers = F.aggregate(
        iterations, F.transform(links, init_pointer), jump_pointers
    )
    return links_by_account.withColumn("ends", links["end"]).select(
        "account_id", F.inline(F.zip_with(links, root_pointers, build_candidate))
    )


def build_renewal_chains(deals: DataFrame) -> DataFrame:
    """Trace each non-expansion contract back to the root of its renewal chain.

    The predecessor of a renewal or upgrade is the account's contract that ends on its start date,
    with ties broken by earliest entry. ``price_index`` is a contract's seat price divided by the
    root's.
    """
    base_contracts = deals.where(_is_base_contract()).select(
        "account_id",
        "deal_id",
        entry_order().alias("entry"),
        F.col("contract_start_date").alias("start"),
        F.col("contract_end_date").alias("end"),
        F.when(_is_renewal_type(), F.col("contract_start_date")).alias(
            "continues_from"
        ),
        safe_divide("realized_price", "contracted_seats").alias("seat_price"),
    )

    def get_root_field(name: str) -> Column:
        return F.when(F.col("root").isNull(), F.col(name)).otherwise(
            F.col("root")[name]
        )

    join_keys = ["account_id", "continues_from"]
    return salted_join(
        base_contracts,
        _find_predecessor_candidates(base_contracts),
        join_keys,
        spread_by="deal_id",
    ).select(
        "deal_id",
        "account_id",
        "previous_deal_id",
        get_root_field("deal_id").alias("root_deal_id"),
        F.zeroifnull("depth").alias("depth"),
        get_root_field("start").alias("chain_start"),
        safe_divide("seat_price", get_root_field("seat_price")).alias("price_index"),
    )


def _count_live_parents(contracts: DataFrame) -> DataFrame:
    """Count the active base contracts for each account and expansion start date."""
    is_start = F.col("edge") == 0
    count_delta = F.when(
        _is_base_contract(), F.when(is_start, 1).otherwise(-1)
    ).otherwise(0)
    cumulative_window = Window.partitionBy("account_id").orderBy("day")
    return (
        contracts.select(
            "*", F.posexplode(F.array(*_TERM_COLUMNS)).alias("edge", "day")
        )
        .groupBy("account_id", "day")
        .agg(
            F.sum(count_delta).alias("change"),
            F.bool_or(is_start & _is_expansion()).alias("wanted"),
        )
        .withColumn("live_parents", F.sum("change").over(cumulative_window))
        .where("wanted")
        .select("account_id", F.col("day").alias("contract_start_date"), "live_parents")
    )


def _find_coterminous_parents(contracts: DataFrame) -> DataFrame:
    """Find the earliest-entered coterminous parent, if any, for each account and expansion term."""
    end_date_window = Window.partitionBy("account_id", "contract_end_date").orderBy(
        "contract_start_date"
    )
    has_positive_term = F.col("contract_start_date") < F.col("contract_end_date")
    parent_deal_id = F.when(
        has_positive_term, F.min("parent").over(end_date_window)["deal_id"]
    )
    return (
        contracts.groupBy("account_id", *_TERM_COLUMNS)
        .agg(
            F.min(
                F.when(_is_base_contract(), F.struct(entry_order(), "deal_id"))
            ).alias("parent"),
            F.bool_or(_is_expansion()).alias("wanted"),
        )
        .withColumn("parent_deal_id", parent_deal_id)
        .where("wanted")
        .select("account_id", *_TERM_COLUMNS, "parent_deal_id")
    )


def audit_coterminous_expansions(deals: DataFrame) -> DataFrame:
    """Check that each won expansion shares its end date with a contract active at its start.

    Other operators sum overlapping contracts, which is correct only if this holds.
    """
    contracts = deals.where(is_contract())
    join_keys = ["account_id", *_TERM_COLUMNS]
    parents = _find_coterminous_parents(contracts).join(
        _count_live_parents(contracts), join_keys[:2]
    )
    finding = first_matching_label(
        {
            "aligned": F.col("parent_deal_id").isNotNull(),
            "misaligned": F.col("live_parents") > 0,
        },
        otherwise="no_parent",
    )
    return salted_join(
        contracts.where(_is_expansion()), parents, join_keys, spread_by="deal_id"
    ).select(
        "deal_id",
        "account_id",
        "live_parents",
        finding.alias("finding"),
        "parent_deal_id",
    )


def find_account_master_drift(tables: Tables) -> DataFrame:
    """Find accounts whose stored tier, status or churn date does not match their contracts."""
    recency_key = F.struct("contract_start_date", entry_order(), "deal_id")
    latest_end_date = F.max("contract_end_date")
    is_churned = latest_end_date <= date_literal(tables.reporting_date)
    ledger_state = (
        tables.deals.where(is_contract())
        .groupBy("account_id")
        .agg(
            F.max_by("contract_tier", recency_key).alias("ledger_tier"),
            F.when(is_churned, "churned").otherwise("active").alias("ledger_status"),
            F.when(is_churned, latest_end_date).alias("ledger_churn_date"),
        )
    )
    matches_ledger = (
        (F.col("current_tier") == F.col("ledger_tier"))
        & (F.col("account_status") == F.col("ledger_status"))
        & F.col("churn_date").eqNullSafe(F.col("ledger_churn_date"))
    )
    return (
        tables.accounts.join(ledger_state, "account_id")
        .where(~matches_ledger)
        .select(
            "account_id",
            "current_tier",
            "ledger_tier",
            "account_status",
            "ledger_status",
            "churn_date",
            "ledger_churn_date",
        )
    )
