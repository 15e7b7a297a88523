"""Business parameters and their defaults. Each operator takes the ones it uses as arguments."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# First and last day of the warehouse's date dimension.
CALENDAR_SPAN = (date(2024, 1, 1), date(2027, 12, 31))

# Maps each CRM pipeline label to its ledger stage.
CRM_STAGES = {
    "lead": "open",
    "demo": "open",
    "proposal": "open",
    "negotiation": "open",
    "won": "closed_won",
    "lost": "closed_lost",
}


@dataclass(frozen=True)
class PriceTestDesign:
    """Deal eligibility and evaluation criteria for a price test."""

    window_start: date = date(2026, 1, 1)
    window_end: date = date(2026, 6, 30)
    eligible_types: tuple[str, ...] = ("new_business", "expansion")
    # Columns to stratify by when comparing the arms within a tier.
    strata: tuple[str, ...] = ("deal_type",)
    # Minimum margin uplift for adopting a price increase outright.
    adopt_at: float = 0.05
    # Critical z-value for two-sided confidence intervals; 1.96 gives 95%.
    z: float = 1.96


@dataclass(frozen=True)
class DiscountPolicy:
    """Discount approval bands and the thresholds that flag a deal for review."""

    # Maximum discount each role may approve, ascending. The last role also covers anything higher.
    bands: tuple[tuple[Decimal, str], ...] = (
        (Decimal("0.10"), "Account Executive"),
        (Decimal("0.20"), "Sales Manager"),
        (Decimal("0.30"), "VP Revenue"),
        (Decimal("1.00"), "CFO"),
    )
    margin_floor: Decimal = Decimal("0.45")
    # Maximum deviation from the rate card before a net seat price is flagged.
    card_tolerance: Decimal = Decimal("0.35")


@dataclass(frozen=True)
class ExpansionPolicy:
    """Usage score weights and the thresholds that identify expansion candidates."""

    seat_weight: float = 0.45
    api_weight: float = 0.30
    storage_weight: float = 0.25
    min_snapshots: int = 4
    # Momentum is the change in score over this many snapshots.
    momentum_lag: int = 3
    sustained_months: int = 2
    # Weights of score, momentum and contract value in the 100-point readiness index.
    index_points: tuple[int, int, int] = (50, 25, 25)


@dataclass(frozen=True)
class ChurnAssumptions:
    """Parameters for scaling a tier's churn rate by a clamped ``intercept - slope * score``."""

    intercept: float = 1.85
    slope: float = 1.15
    min_factor: float = 0.30
    max_factor: float = 2.6
    max_annual_hazard: float = 0.95
    upgrade_score: float = 1.05


@dataclass(frozen=True)
class Policy:
    """The parameters a rulebook can configure, grouped for jobs that use several of them."""

    price_test: PriceTestDesign = PriceTestDesign()
    discounts: DiscountPolicy = DiscountPolicy()
    expansion: ExpansionPolicy = ExpansionPolicy()
