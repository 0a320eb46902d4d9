import pytest

from tests.support.results import collect_sorted_rows
from tillhouse.operators.rules import (
    ExpectationValidator,
    Expectation,
    failed_columns,
    flag_invalid_rows,
    required_rules,
)
from tillhouse.storage.frames import create_small_df

RULES = {**required_rules("name"), "amount": "amount > 0"}
EXPECTATIONS = [
    Expectation("has_name", "name IS NOT NULL"),
    Expectation("is_positive", "amount > 0", "warn"),
]


@pytest.fixture
def rows(spark):
    schema = {"id": "int", "name": "string", "amount": "int"}
    return create_small_df(
        spark, schema, [(1, "a", 1), (2, " ", 1), (3, "b", 0), (4, None, None)]
    )


def test_invalid_rows_are_flagged_and_kept(rows):
    flags = collect_sorted_rows(flag_invalid_rows(rows, RULES), "id", "is_quarantined")
    assert flags == [(1, False), (2, True), (3, True), (4, True)]


def test_empty_rules_flag_no_rows(rows):
    assert flag_invalid_rows(rows, {}).filter("NOT is_quarantined").count() == 4


def test_required_numeric_column_allows_zero_but_not_null(rows):
    assert collect_sorted_rows(
        flag_invalid_rows(rows, required_rules("amount")).filter("is_quarantined"), "id"
    ) == [(4,)]


def test_failed_columns_are_listed_alphabetically(rows):
    failures = collect_sorted_rows(rows, "id", failed_columns(RULES))
    assert failures == [(1, ""), (2, "name"), (3, "amount"), (4, "amount,name")]


def test_expectation_counts_are_computed_before_dropping_rows(rows):
    validator = ExpectationValidator(rows, EXPECTATIONS)
    assert sorted(row.id for row in validator.rows.collect()) == [1, 2, 3]
    assert validator.outcomes() == [
        ("has_name", "drop", 3, 1),
        ("is_positive", "warn", 2, 2),
    ]


def test_expectation_counts_are_zero_for_empty_input(rows):
    validator = ExpectationValidator(rows.filter("id < 0"), EXPECTATIONS)
    assert validator.rows.collect() == []
    assert validator.outcomes() == [
        ("has_name", "drop", 0, 0),
        ("is_positive", "warn", 0, 0),
    ]
