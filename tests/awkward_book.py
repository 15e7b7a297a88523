"""Generate a small random dataset of synthetic business data that exercises edge cases.

Values are drawn from short lists, so ties, exact thresholds and rounding midpoints are common. Keys
are skewed: one account has a third of the deals, and one deal has a third of the changes. The
reporting date may fall mid-month, contracts may predate signup, and the feeds and raw batch are
deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from seatwise.sources.schemas import (
    BUSINESS_COLUMNS,
    CRM_DEAL_COLUMNS,
    DEAL_COLUMNS,
    STAGED_NAMES,
)
from tests import builders
from tests.builders import TIERS, add_months, month_end

ACCOUNT_IDS = [2**40 + offset for offset in range(90)]

_EDGE_CASE_NAMES = [
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    " padded ",
    "#é𝄞",
    '""',
    "null",
]
_CRM_LABELS = [
    "lead",
    "demo",
    "Proposal",
    "negotiation",
    "negotiation",
    " won ",
    "WON",
    "lost",
]
# The first and last days of the price test, and a date outside the calendar range.
_EDGE_DATES = [date(2026, 1, 1), date(2026, 6, 30), date(2028, 1, 1)]
_FIELD_CORRUPTION_TEMPLATES = [
    "{}",
    '"{}"',
    '"{}',
    '"{}, ""x"""',
    "{},",
    " {}",
    "+{}",
    "{}5",
    "99999{}",
    '""',
]
_BAD_VALUES = {
    "string": ["", "starter", " open"],
    "date": [date(2020, 1, 1), date(2030, 1, 1)],
}


def _random_account_id(rng: random.Random) -> int:
    return ACCOUNT_IDS[0] if rng.random() < 1 / 3 else rng.choice(ACCOUNT_IDS[:-5])


def _random_date(rng: random.Random, as_of: date) -> date:
    base_date = add_months(as_of, rng.randint(-20, 1))
    return rng.choice(
        [
            base_date.replace(day=1),
            base_date,
            base_date + timedelta(1),
            month_end(base_date),
        ]
    )


def _random_account(rng: random.Random, account_id: int, as_of: date) -> dict:
    signup_date = _random_date(rng, as_of)
    is_churned = rng.random() < 0.15
    return builders.account(
        account_id,
        company_name=f"{rng.choice(_EDGE_CASE_NAMES)}{account_id}{rng.choice(_EDGE_CASE_NAMES)}",
        industry=rng.choice(["Software", "SOFTWARE", "", "Food, Drink"]),
        region=rng.choice(["North", "North", "North ", "Süd"]),
        employee_count=rng.choice([5, 40, 40, 900]),
        signup_date=signup_date,
        current_tier=rng.choice(TIERS)["contract_tier"],
        account_status="churned" if is_churned else "active",
        churn_date=(
            month_end(add_months(signup_date, rng.randint(0, 14)))
            if is_churned
            else None
        ),
    )


def _random_deal(rng: random.Random, as_of: date) -> dict:
    tier = rng.choice(TIERS)
    seats = rng.choice([1, 4, 10, 16, 20, 80, 256])
    list_price = (
        seats
        * tier["annual_list_price_per_seat"]
        * rng.choice([1, 1, 1, Decimal("1.35"), 2])
    )
    net_price = list_price * Decimal(
        rng.choice(["1", "0.9", "0.8", "0.7", "0.65", "0.9375", "0.5"])
    )
    net_price = rng.choice(
        [net_price] * 12
        + [net_price - Decimal("0.01"), Decimal("0.05"), Decimal("12.06")]
    )
    start = _random_date(rng, as_of)
    term_months = rng.choice([1, 1, 3, 12, 12, 24])
    return builders.deal(
        _random_account_id(rng),
        start=start,
        end=rng.choice([add_months(start, term_months)] * 9 + [start + timedelta(3)]),
        transaction_id=rng.getrandbits(60),
        contract_tier=tier["contract_tier"],
        deal_type=rng.choice(
            ["new_business", "expansion", "expansion", "renewal", "upgrade"]
        ),
        deal_stage=rng.choice(["closed_won"] * 4 + ["closed_lost", "open"]),
        pricing_variant=rng.choice(
            ["control", "test"] + ["not_in_test"] * 5 * tier["tier_rank"]
        ),
        contracted_seats=seats,
        list_price=list_price,
        realized_price=net_price,
        unit_cost=net_price * Decimal(rng.choice(["0", "0.3", "0.55", "0.56", "1.4"])),
        contract_term_months=term_months,
        close_date=rng.choice([start] * 6 + _EDGE_DATES),
    )


def _random_snapshots(rng: random.Random, account: dict, as_of: date) -> list[dict]:
    tier = next(
        tier for tier in TIERS if tier["contract_tier"] == account["current_tier"]
    )
    snapshot_dates = {
        month_end(add_months(as_of, -months_ago))
        for months_ago in range(1, rng.randint(1, 12))
    }
    snapshot_dates |= {as_of, as_of - timedelta(rng.randint(1, 70))}

    def random_usage_ratio() -> Decimal:
        return Decimal(rng.choice(["0", "0.55", "0.85", "0.85", "1", "1", "1.25", "2"]))

    return [
        builders.snapshot(
            account["account_id"],
            day,
            seats=rng.choice([0, 10, 17, 20, 20, 30, 120]),
            api=int(tier["included_api_calls"] * random_usage_ratio()),
            storage=tier["included_storage_gb"] * random_usage_ratio(),
        )
        for day in sorted(snapshot_dates)
        if rng.random() < 0.85
    ]


def _corrupt_row(
    rng: random.Random, row: dict, schema: dict[str, str], probability: float
) -> dict:
    row = dict(row)
    while rng.random() < probability:
        column, dtype = rng.choice(list(schema.items()))
        row[column] = rng.choice([None, *_BAD_VALUES.get(dtype, [-1, 0, 7])])
    return row


def _random_timestamp(rng: random.Random, as_of: date) -> datetime:
    day = month_end(add_months(as_of, rng.randint(-1, 2)))
    offset = timedelta(
        hours=rng.choice([-500, -21.5, 23, 24]), microseconds=rng.choice([0, -1])
    )
    return datetime(day.year, day.month, day.day) + offset


def _random_changes(rng: random.Random, deals: list[dict], as_of: date) -> list[dict]:
    deal_ids = [row["deal_id"] for row in deals[:60]] + [
        f"NEW-{index}" for index in range(60)
    ]
    changes = []
    for change_seq in rng.sample(range(10_000), 600):
        change = _random_deal(rng, as_of) | {
            "crm_stage": rng.choice(_CRM_LABELS),
            "win_probability": 0.25,
        }
        change = _corrupt_row(rng, change, CRM_DEAL_COLUMNS, 0.15) | {
            "deal_id": "NEW-0" if rng.random() < 1 / 3 else rng.choice(deal_ids),
            "modified_at": _random_timestamp(rng, as_of),
            "rep_note": rng.choice([None, "", "null"]),
        }
        if changes and rng.random() < 0.15:
            change = rng.choice(changes) | rng.choice(
                [{}, {"rep_note": change["rep_note"]}]
            )
        delay = timedelta(
            hours=rng.choice([0, 1, 900]), microseconds=rng.choice([0, 1])
        )
        changes.append(
            change
            | {"change_seq": change_seq, "polled_at": change["modified_at"] + delay}
        )
    return changes + rng.choices(changes, k=40) + changes[:1] * 100


def _random_readings(rng: random.Random, as_of: date) -> list[dict]:
    metric_values = [0, 3, 3, 8, 8, 12, 12, 50, 50, 50, -1, None]
    readings = [
        builders.reading(
            reading_id,
            rng.choice([_random_account_id(rng)] * 12 + [None, 7]),
            _random_timestamp(rng, as_of),
            *rng.choices(metric_values, k=3),
        )
        | {"received_at": _random_timestamp(rng, as_of)}
        for reading_id in rng.sample(range(10_000), 400)
    ]
    return readings + rng.choices(readings, k=40)


def _random_csv_lines(rng: random.Random, deals: list[dict]) -> list[dict]:
    lines = [None, "", ",".join(DEAL_COLUMNS)]
    for row in deals:
        fields = ["" if row[name] is None else str(row[name]) for name in DEAL_COLUMNS]
        index = rng.randrange(len(fields))
        fields[index] = rng.choice(_FIELD_CORRUPTION_TEMPLATES).format(fields[index])
        lines.append(",".join(fields))
    return [
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(lines)
    ]


def generate_edge_case_dataset(seed: int, as_of: date) -> dict[str, list[dict]]:
    """Generate rows for every input table. The four warehouse tables satisfy their constraints."""
    rng = random.Random(seed)
    accounts = [_random_account(rng, account_id, as_of) for account_id in ACCOUNT_IDS]
    deals = [_random_deal(rng, as_of) for _ in range(700)]
    deals[-1]["deal_id"] = f"SWEEP-{ACCOUNT_IDS[1]}-1"
    usage = [
        row
        for account in accounts[:-2]
        for row in _random_snapshots(rng, account, as_of)
    ]
    dataset = {
        "accounts": accounts,
        "tiers": TIERS,
        "deals": deals,
        "usage_snapshots": usage,
    }
    for name, staged_name in STAGED_NAMES.items():
        rows = (
            dataset[name]
            + rng.choices(dataset[name], k=8)
            + dataset[name][:1] * (len(dataset[name]) // 2)
        )
        dataset[staged_name] = builders.with_row_ids(
            [_corrupt_row(rng, row, BUSINESS_COLUMNS[name], 0.3) for row in rows]
        )
    rule_book_to_truncate = builders.rule_book(9)
    free_tier = TIERS[0] | {"annual_list_price_per_seat": 0}
    return dataset | {
        "deal_changes": _random_changes(rng, deals, as_of),
        "meter_readings": _random_readings(rng, as_of),
        "deal_csv_lines": _random_csv_lines(rng, deals),
        "later_deals": deals,
        "later_usage": usage,
        "rule_books": [
            builders.rule_book(7),
            builders.rule_book(3, [free_tier], expansion_rules={}),
            {"revision": 4, "rules_json": '{"tiers": {"Bare": {}}, "unknown": [1]}'},
            {"revision": 5, "rules_json": "{}"},
            {"revision": 8, "rules_json": builders.rule_book()["rules_json"] + "}"},
            rule_book_to_truncate
            | {"rules_json": rule_book_to_truncate["rules_json"][:-20]},
            {"revision": 10, "rules_json": "{'tiers': {}}"},
            {"revision": 11, "rules_json": ""},
        ],
    }
