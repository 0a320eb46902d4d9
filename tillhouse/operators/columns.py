"""Narrow transformations that map source rows to the common data model. None of them shuffles.

Where a function takes a list of columns, names are matched case-sensitively and those missing from
the DataFrame are ignored, so one list can be reused across sources.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.text import compose_key, proper_case, quote_name

FRACTION_TYPE = "decimal(10,6)"


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that two columns can swap names."""
    new_names = [renames.get(name, name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the listed columns. Unlike `DataFrame.drop`, this is case-sensitive."""
    return df.selectExpr(
        *(quote_name(name) for name in df.columns if name not in columns)
    )


def normalize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the listed columns and convert them to proper case."""
    existing_columns = [name for name in columns if name in df.columns]
    return derive_columns(
        df, {name: proper_case(quote_name(name)) for name in existing_columns}
    )


def add_composite_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]], store_column: str = "datasource"
) -> DataFrame:
    """Add keys that are unique across stores by combining each key's id columns with the store."""
    return derive_columns(
        df,
        {
            key: compose_key(*map(quote_name, (*ids, store_column)))
            for key, ids in keys.items()
        },
    )


def add_audit_columns(
    df: DataFrame, load_time: str = "current_timestamp()"
) -> DataFrame:
    """Mark rows as current, and as inserted and modified at `load_time`, a SQL expression."""
    audit_exprs = {
        "inserted_date": load_time,
        "modified_date": load_time,
        "is_current": "true",
    }
    return derive_columns(df, audit_exprs)


def to_common_model(
    df: DataFrame,
    renames: Mapping[str, str],
    datasource: str | None,
    percent_columns: Iterable[str] = (),
) -> DataFrame:
    """Rename a store's columns, convert percentages to fractions and add `datasource` if absent."""
    if "datasource" not in df.columns:
        df = df.withColumn("datasource", lit(datasource))
    fractions = {
        c: f"cast({quote_name(c)} / 100 AS {FRACTION_TYPE})" for c in percent_columns
    }
    return derive_columns(rename_columns(df, renames), fractions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
