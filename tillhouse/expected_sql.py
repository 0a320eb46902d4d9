"""Reference SQL used to verify query results independently.

The statements use the DuckDB dialect. They live in each package's `sql` folder, are named after
what they compute, and reference the source tables and each other by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def expected_sql(name: str, /, **overrides: str) -> str:
    """Return the named statement with its dependencies prepended as CTEs.

    `overrides` add statements or replace existing ones with the same name.
    """
    sql_by_name = {**statements(), **overrides}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
