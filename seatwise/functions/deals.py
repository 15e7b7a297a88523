"""Column expressions for deal stage, contract status, economics and discount approval."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.policy import DiscountPolicy

ARMS = ("control", "test")
NOT_IN_TEST = "not_in_test"
RENEWING_TYPES = ("renewal", "upgrade")

_MAX_TRANSACTION_ID = 2**63 - 1


def is_won() -> Column:
    """Match closed-won deals, the only ones that count as revenue."""
    return F.col("deal_stage") == "closed_won"


def is_lost() -> Column:
    """Match closed-lost deals."""
    return F.col("deal_stage") == "closed_lost"


def is_open() -> Column:
    """Match deals that are still open."""
    return F.col("deal_stage") == "open"


def in_price_test() -> Column:
    """Match deals assigned to either arm of the price test."""
    return F.col("pricing_variant").isin(*ARMS)


def is_contract() -> Column:
    """Match won deals with non-null contract start and end dates."""
    has_dates = (
        F.col("contract_start_date").isNotNull()
        & F.col("contract_end_date").isNotNull()
    )
    return is_won() & has_dates


def is_ever_live() -> Column:
    """Match contracts that are active for at least one day."""
    return is_won() & (F.col("contract_start_date") < F.col("contract_end_date"))


def is_live(day: Column) -> Column:
    """Match contracts active on ``day`` (start date inclusive, end date exclusive)."""
    return (
        is_won()
        & (F.col("contract_start_date") <= day)
        & (F.col("contract_end_date") > day)
    )


def entry_order() -> Column:
    """Return the tie-breaking sort key. CRM feed deals have no transaction id and sort last."""
    return F.coalesce("transaction_id", F.lit(_MAX_TRANSACTION_ID))


def _decimal_divide(amount: Column, divisor: str, result_type: str) -> Column:
    # A dividend with scale 6 makes Spark keep enough digits of the quotient that the cast,
    # which rounds half up, always gives the same result as rounding the exact value.
    return F.try_divide(amount.cast("decimal(19,6)"), F.col(divisor)).try_cast(
        result_type
    )


def margin() -> Column:
    """Return annual price minus annual cost; ``unit_cost`` is per deal, not per seat."""
    return F.col("realized_price") - F.col("unit_cost")


def discount_given() -> Column:
    """Return the annual discount amount: list price minus realized price."""
    return F.col("list_price") - F.col("realized_price")


def discount_pct() -> Column:
    """Return the discount as a fraction of list price, to six decimal places."""
    return _decimal_divide(discount_given(), "list_price", "decimal(9,6)")


def gross_margin_pct() -> Column:
    """Return the margin as a fraction of realized price, to six decimal places."""
    return _decimal_divide(margin(), "realized_price", "decimal(9,6)")


def mrr() -> Column:
    """Return monthly recurring revenue: realized price / 12, rounded to cents per deal."""
    return (F.col("realized_price") / 12).cast("decimal(14,2)")


def weighted_value() -> Column:
    """Return the realized price weighted by win probability."""
    return F.col("realized_price") * F.col("win_probability")


def derive_deal_economics() -> dict[str, Column]:
    """Return the six derived ledger columns. Division by zero or overflow gives null."""

    def per_seat(price_column: str) -> Column:
        return _decimal_divide(F.col(price_column), "contracted_seats", "decimal(14,4)")

    return {
        "discount_pct": discount_pct(),
        "gross_margin": margin().try_cast("decimal(14,2)"),
        "gross_margin_pct": gross_margin_pct(),
        "realized_price_per_seat": per_seat("realized_price"),
        "list_price_per_seat": per_seat("list_price"),
        "mrr": mrr(),
    }


def approver(discount: Column, policy: DiscountPolicy) -> Column:
    """Return the lowest role that can approve a discount. Band upper limits are inclusive."""
    *bounded_bands, (_, highest_role) = policy.bands
    eligible_roles = [F.when(discount <= limit, role) for limit, role in bounded_bands]
    return F.coalesce(*eligible_roles, F.when(discount.isNotNull(), highest_role))
