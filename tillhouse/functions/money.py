"""Exact decimal arithmetic for monetary amounts."""

TOTAL_TYPE = "decimal(22,2)"


def cast_to_total_type(amount: str) -> str:
    """Cast an amount to the decimal type used for all reported totals."""
    return f"cast({amount} AS {TOTAL_TYPE})"


def total(amount: str) -> str:
    """Sum amounts exactly and cast the result to `TOTAL_TYPE`."""
    return cast_to_total_type(f"sum({amount})")


def total_or_zero(amount: str) -> str:
    """Cast an aggregated amount to `TOTAL_TYPE`, replacing null (an empty sum) with zero."""
    return cast_to_total_type(f"coalesce({amount}, 0)")


def rounded_mean(amount: str, count: str) -> str:
    """Compute `amount / count` to the nearest cent, rounding half away from zero.

    Integer division keeps this exact. `round(avg(...), 2)` rounds twice and is off by one cent
    when the mean of a large group falls just below a half-cent boundary.
    """
    cents = f"((abs({amount}) * 200 + {count}) DIV (2 * {count}))"
    return f"cast(if({amount} < 0, -{cents}, {cents}) * 0.01 AS decimal(12,2))"
