"""Data-quality rules: quarantine flags in silver, expectations in gold.

A rule is a SQL condition. A row passes only if the condition is true; null counts as a failure.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation

from tillhouse.functions import exprs
from tillhouse.functions.text import is_filled, quote_name
from tillhouse.operators.columns import derive_columns

Rules = Mapping[str, str]
"""Maps each validated column to the condition that a valid value satisfies."""


def required_rules(*columns: str) -> dict[str, str]:
    """Build rules that reject null, empty or all-space values in these columns."""
    return {column: is_filled(f"string({quote_name(column)})") for column in columns}


def meets_all(conditions: Iterable[str]) -> str:
    """Build a predicate that is true if every condition is true, and is never null."""
    return (
        " AND ".join(f"(({condition}) <=> true)" for condition in conditions) or "true"
    )


def flag_invalid_rows(
    df: DataFrame, rules: Rules, flag_column: str = "is_quarantined"
) -> DataFrame:
    """Flag the rows that fail a rule. They are kept so that they can be investigated."""
    return derive_columns(df, {flag_column: f"NOT ({meets_all(rules.values())})"})


def failed_columns(rules: Rules) -> str:
    """Build an expression that lists the columns that fail validation, in alphabetical order."""
    failure_exprs = [
        f"if({rules[column]}, NULL, '{column}')" for column in sorted(rules)
    ]
    return f"concat_ws(',', {', '.join(failure_exprs)})"


class Expectation(NamedTuple):
    """A row-level data-quality check. Failing rows are either dropped or only counted."""

    name: str
    condition: str
    action: Literal["drop", "warn"] = "drop"


class ExpectationResult(NamedTuple):
    """Pass and fail counts for one expectation, evaluated independently over all candidate rows."""

    expectation: str
    action: str
    passed: int
    failed: int


def drop_violations(df: DataFrame, expectations: Iterable[Expectation]) -> DataFrame:
    """Keep the rows that meet every expectation whose action is 'drop'."""
    return df.filter(meets_all(e.condition for e in expectations if e.action == "drop"))


class ExpectationValidator:
    """Enforces expectations and counts violations in the same pass that writes `rows`."""

    def __init__(
        self, candidates: DataFrame, expectations: Sequence[Expectation]
    ) -> None:
        self._expectations = expectations
        self._observation = Observation()
        count_exprs = [
            f"count_if({e.condition}) AS {quote_name(e.name)}" for e in expectations
        ]
        observed_df = candidates.observe(
            self._observation, *exprs("count(*) AS _rows", *count_exprs)
        )
        self.rows = drop_violations(observed_df, expectations)

    def outcomes(self) -> list[ExpectationResult]:
        """Return the results. Run an action on `rows` first, as this blocks until one finishes."""
        counts = self._observation.get
        return [
            ExpectationResult(
                e.name, e.action, counts[e.name], counts["_rows"] - counts[e.name]
            )
            for e in self._expectations
        ]
