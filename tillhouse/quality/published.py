"""Verification of a scheduled run using only the catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import quote_name
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.plans.star import GOLD_TABLES
from tillhouse.storage.frames import Schema

TABLE_STATS_SCHEMA = {
    "schema_name": "string",
    "table_name": "string",
    "row_count": "bigint",
    "current_rows": "bigint",
    "last_loaded": "timestamp",
}


def get_published_table_stats(
    spark: SparkSession, schema_prefix: str = ""
) -> DataFrame:
    """Query each standard table by name for its row count, current row count and last load time.

    The last two are null for tables without the corresponding metadata columns.
    """

    def build_query(
        layer: str, name: str, current_rows: str = "NULL", last_loaded: str = "NULL"
    ) -> str:
        return (
            f"SELECT '{layer}', '{name}', count(*), bigint({current_rows}), timestamp({last_loaded})"
            f" FROM {quote_name(schema_prefix + layer)}.{name}"
        )

    def get_metadata_exprs(schema: Schema) -> tuple[str, ...]:
        return (
            ("count_if(is_current)", "max(inserted_date)")
            if "is_current" in schema
            else ()
        )

    statements = [
        *(
            build_query("silver", entity.name, *get_metadata_exprs(entity.schema))
            for entity in SILVER_TABLES
        ),
        *(build_query("gold", table.name) for table in GOLD_TABLES),
        build_query("audit", "load_logs", last_loaded="max(loaddate)"),
    ]
    return spark.sql(" UNION ALL ".join(statements)).toDF(*TABLE_STATS_SCHEMA)
