"""Tests comparing column expressions with exact arithmetic in Python."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from seatwise.functions.columns import count_below, literal_array, alias_columns
from seatwise.functions.dates import count_dates_before
from seatwise.functions.deals import derive_deal_economics
from seatwise.functions.numeric import round_half_up, safe_divide
from seatwise.operators.calendar import calendar
from tests.builders import deal, make_df


def divide_exactly(
    numerator, denominator, scale: int, precision: int = 38
) -> Decimal | None:
    if not denominator:
        return None
    value = Fraction(numerator) / Fraction(denominator) * 10**scale
    unscaled = math.floor(abs(value) + Fraction(1, 2)) * (-1 if value < 0 else 1)
    return Decimal(unscaled).scaleb(-scale) if abs(unscaled) < 10**precision else None


def test_deal_economics_are_exact_across_full_price_range(spark):
    rng = random.Random(0)

    def sample_amount() -> Decimal:
        cents = rng.choice(
            [rng.randrange(10 ** rng.randint(1, 14)), 1206, 2_000_000, 10**14 - 1]
        )
        return Decimal(cents).scaleb(-2)

    rows = [
        deal(
            list_price=sample_amount(),
            realized_price=sample_amount(),
            unit_cost=sample_amount(),
        )
        | {"contracted_seats": rng.choice([0, 1, 7, 800, 2**31 - 1])}
        for _ in range(3000)
    ]
    # A discount that falls short of a rounding tie by one part in 10**20.
    rows.append(
        deal(list_price=Decimal("980000000000.01"), price=Decimal("979999510000.01"))
    )
    for row in (
        make_df(spark, "deals", rows)
        .select("*", *alias_columns(derive_deal_economics()))
        .collect()
    ):
        list_price = row.list_price
        net_price = row.realized_price
        seats = row.contracted_seats
        assert row.discount_pct == divide_exactly(
            list_price - net_price, list_price, 6, 9
        )
        assert row.gross_margin == net_price - row.unit_cost
        assert row.gross_margin_pct == divide_exactly(
            net_price - row.unit_cost, net_price, 6, 9
        )
        assert row.realized_price_per_seat == divide_exactly(net_price, seats, 4, 14)
        assert row.list_price_per_seat == divide_exactly(list_price, seats, 4, 14)
        assert row.mrr == divide_exactly(net_price, 12, 2)


def test_round_half_up_rounds_ties_away_from_zero(spark):
    pairs = spark.range(-20_000, 20_000).select(
        "id", F.explode(F.lit([80, 1000, 7])).alias("by")
    )
    for dividend, divisor, rounded in pairs.select(
        "*", round_half_up(safe_divide("id", "by"), 2)
    ).collect():
        assert repr(rounded) == repr(float(divide_exactly(dividend, divisor, 2)))


def test_count_dates_before_counts_strictly_earlier_dates(spark):
    boundaries = [
        date(2024, 1, 31),
        date(2024, 2, 28),
        date(2024, 2, 28),
        date(2024, 3, 15),
    ]
    days = calendar(
        spark, (boundaries[0] - timedelta(40), boundaries[-1] + timedelta(40))
    )
    for day, actual in days.select(
        "date_key", count_dates_before(boundaries, "date_key")
    ).collect():
        assert actual == sum(boundary < day for boundary in boundaries)


def test_count_below_searches_arrays_of_any_length(spark):
    for values in ([], [3], [1, 3, 3, 3], [0, 2, 2, 5, 6, 6, 6, 9]):
        count_expr = count_below(literal_array(values, "int"), F.col("id"), len(values))
        for threshold, actual in spark.range(-1, 11).select("id", count_expr).collect():
            assert actual == sum(value < threshold for value in values)
