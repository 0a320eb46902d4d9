"""Date expressions that are independent of the session time zone."""

from datetime import date
from typing import NamedTuple

SECONDS_PER_DAY = 86_400


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date


def date_literal(day: date) -> str:
    """Format a Python date as a SQL literal, allowing predicate pushdown to files and databases."""
    return f"DATE '{day.isoformat()}'"


def is_within(day: str, start_date: date, end_date: date) -> str:
    """Check whether `day` is between `start_date` and `end_date`, inclusive."""
    return f"({day} BETWEEN {date_literal(start_date)} AND {date_literal(end_date)})"


def midnight_utc(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def to_date_key(day: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def from_date_key(key: str) -> str:
    """Convert a yyyyMMdd integer key to a date."""
    return f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd date, ignoring surrounding whitespace. Invalid input yields null."""
    pattern = r"\A\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\s*\z"
    return f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS date)"
