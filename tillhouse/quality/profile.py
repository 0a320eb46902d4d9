"""Column profiling for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sketches import distinct_estimate
from tillhouse.functions.text import quote_name, quote_text
from tillhouse.operators.columns import union_all
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.schemas import BATCHED_STORE_TABLES, REVIEW_FILE


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in one pass, shuffling only fixed-size sketches."""
    profile_exprs = []
    for name, dtype in df.dtypes:
        column = quote_name(name)
        is_string = dtype == "string"
        profile_exprs.append(f"""struct(
                {quote_text(name)} AS column_name,
                count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                {f"count_if(trim({column}) = '')" if is_string else "0L"} AS blank_count,
                {f"max(length({column}))" if is_string else "int(NULL)"} AS max_length,
                {distinct_estimate(column)} AS distinct_estimate)""")
    aggregated_df = df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return aggregated_df.selectExpr("inline(profiles)")


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts and the max length of each raw column."""
    folder = SourceFolder(spark, source_dir)
    return union_all(
        profile_columns(folder.read(table)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (*BATCHED_STORE_TABLES, REVIEW_FILE)
    )
