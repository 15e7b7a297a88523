"""Tests for CSV parsing and rulebook loading. Malformed inputs are synthetic and deliberately corrupted."""

from datetime import date
from decimal import Decimal
from hypothesis import strategies as st

from seatwise import Policy
from seatwise.sources import rulebook
from seatwise.sources.csv_files import parse_csv_lines
from tests.builders import TIERS, account, make_df, rule_book
from tests.comparison import assert_same_rows

TEXT_LISTS_STRATEGY = st.lists(
    st.text(st.sampled_from('",\\\n\r\t #\0\ufeffaé𝄞'), max_size=6), min_size=40
)


COLUMN_TYPES = {
    "id": "smallint",
    "name": "string",
    "price": "decimal(4,2)",
    "day": "date",
}

WELL_FORMED_LINES = {
    "1,a,2.5,2024-02-29": (1, "a", Decimal("2.50"), date(2024, 2, 29)),
    ",,,": (None, None, None, None),
    '"+007"," a,""b"" ","-.125",""': (7, ' a,"b" ', Decimal("-0.13"), None),
    "-32768, é\\ ,99.994,": (-32768, " é\\ ", Decimal("99.99"), None),
    '0,"two\nlines",5.,': (0, "two\nlines", Decimal("5.00"), None),
    f"{'0' * 40}1,,{'0' * 40}1.{'4' * 60},": (1, None, Decimal("1.44"), None),
    ',"' + 'x""' * 50_000 + '",,': (None, 'x"' * 50_000, None, None),
}

MALFORMED_LINES = [
    *[" ", "1,a,2", "1,a,2,,", '1,"a,2,', '1,"a"b,2,', '1,a,2,"', '1,a,2,,"x'],
    *[
        "32768,,,",
        " 1,,,",
        "1.0,,,",
        "١,,,",
        ",,99.995,",
        ",,1e1,",
        ",,.,",
        f",,{'9' * 60},",
    ],
    *[
        ",,,2023-02-29",
        ",,,2024-2-09",
        ",,,2024-02-09 ",
        ",,,2024-02-09\n",
        ",,,0000-01-01",
    ],
]


def test_strict_csv_parsing_flags_malformed_lines_without_failing(spark):
    texts = [*WELL_FORMED_LINES, *MALFORMED_LINES, None, "", "id,name,price,day"]
    lines = [
        {"line_id": line_id, "raw_line": text} for line_id, text in enumerate(texts)
    ]
    parsed = parse_csv_lines(
        make_df(spark, "deal_csv_lines", lines), COLUMN_TYPES
    ).collect()
    expected = {text: (False, *values) for text, values in WELL_FORMED_LINES.items()}
    expected |= dict.fromkeys(MALFORMED_LINES, (True, None, None, None, None))
    assert {row.raw_line: row[2:] for row in parsed} == expected


def test_rulebook_file_sets_rate_card_and_overrides_only_specified_policies(
    spark, tmp_path
):
    bands = [
        {"max_discount_pct": 1, "approver": "Board"},
        {"max_discount_pct": 0.05, "approver": "Rep"},
    ]
    rulebook_row = rule_book(
        experiment={
            "window_start": "2025-02-01",
            "stratification": ["contract_tier", "deal_type"],
        },
        discount_governance={"approval_bands": bands},
    )
    (tmp_path / "rules.json").write_text(rulebook_row["rules_json"])
    rule_books = rulebook.read_rulebook_file(spark, str(tmp_path / "rules.json"))

    expected_rate_card = [tier | {"capacity_threshold_pct": 0.85} for tier in TIERS]
    assert_same_rows(
        rulebook.get_current_rate_card(rule_books),
        make_df(spark, "tiers", expected_rate_card),
    )
    policy = rulebook.get_current_policy(rule_books)
    assert policy.discounts.bands == ((Decimal("0.05"), "Rep"), (1, "Board"))
    assert policy.price_test.window_start == date(2025, 2, 1)
    assert (policy.price_test.strata, policy.expansion) == (
        ("deal_type",),
        Policy().expansion,
    )
