from datetime import date
from decimal import Decimal

import pytest

from tests.support.results import assert_same_rows, collect_sorted_rows, run_duckdb
from tests.support.sources import midnight
from tillhouse.expected_sql import expected_sql
from tillhouse.functions import dates, money, text
from tillhouse.plans.calendar import build_calendar


def evaluate_expression(spark, build_expr, values):
    """Evaluate the built SQL expression for each string and return the results keyed by input."""
    literals = [
        "string(NULL)" if value is None else text.quote_text(value) for value in values
    ]
    (row,) = collect_sorted_rows(
        spark.range(1), *(f"{build_expr(x)} AS c{i}" for i, x in enumerate(literals))
    )
    return dict(zip(values, row, strict=True))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (str, {"it's": "it's", "back\\slash": "back\\slash"}),
        (
            text.is_filled,
            {None: False, "": False, "  ": False, "\t": True, " x ": True},
        ),
        (
            text.proper_case,
            {
                "  ann  ": "Ann",
                "o'BRIEN-lee jr": "O'brien-lee Jr",
                "\tÉva": "\téva",
                None: None,
            },
        ),
        (
            text.parse_int,
            {
                " 4\t": 4,
                "+5": 5,
                "-1": -1,
                "4.5": None,
                "3/5": None,
                "9999999999": None,
                "": None,
            },
        ),
        (text.distinct_words, {"Red  red Lamp ": ["lamp", "red"], "": []}),
        (text.word_sequence, {"Won't work, 2 times!": ["won't", "work", "2", "times"]}),
        (text.plain_letters, {"Zoë O'Néil-3": "zoeoneil"}),
        (
            dates.parse_date,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-1": None,
                "2025": None,
            },
        ),
    ],
)
def test_text_expressions(spark, function, cases):
    assert evaluate_expression(spark, function, cases) == cases


def test_dates_round_trip_through_date_keys_and_utc_timestamps(spark):
    for day in (date(1900, 1, 1), date(2024, 2, 29), date(2025, 12, 31)):
        literal = dates.date_literal(day)
        key = dates.to_date_key(literal)
        timestamp = dates.midnight_utc(literal)
        (row,) = collect_sorted_rows(
            spark.range(1),
            key,
            dates.from_date_key(key),
            timestamp,
            dates.to_utc_date(timestamp),
        )
        assert row == (int(f"{day:%Y%m%d}"), day, midnight(day), day)


@pytest.mark.parametrize(
    ("amount", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("10.00", 3, "3.33"),
        ("49999.99", 10**7, "0.00"),
    ],
)
def test_rounded_mean_rounds_once_half_away_from_zero(spark, amount, count, mean):
    assert collect_sorted_rows(
        spark.range(1), money.rounded_mean(amount, str(count))
    ) == [(Decimal(mean),)]


def test_calendar_matches_reference_sql(spark, tmp_path):
    calendar_table = build_calendar(spark).toArrow()
    assert calendar_table.num_rows == 1461
    assert_same_rows(
        calendar_table, run_duckdb(tmp_path, expected_sql("gold_dim_date"))
    )


def test_fiscal_year_starts_in_april_but_quarter_label_uses_calendar_quarter(spark):
    calendar_df = build_calendar(spark, date(2024, 3, 31), date(2024, 4, 1))
    assert collect_sorted_rows(
        calendar_df, "day_of_week", "is_weekend", "fiscal_quarter", "fiscal_year"
    ) == [
        (1, True, "FQ1", 2024),
        (2, False, "FQ2", 2025),
    ]
