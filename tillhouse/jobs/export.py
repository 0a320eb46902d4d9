"""Customer exports for recipients who must not see contact details."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import drop_columns, rename_columns
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.schemas import B_CUSTOMERS
from tillhouse.storage.files import literal_path
from tillhouse.storage.scratch import new_scratch_path

# Both constants include columns found only in some source extracts; missing columns are ignored.
EXPORT_RENAMES = {**B_CUSTOMERS.renames, "loyalty_no": "loyalty_id"}
CONTACT_COLUMNS = ("email", "phone", "address", "birth_date", "CITY")


def customer_export_without_contacts(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    renames: Mapping[str, str] = EXPORT_RENAMES,
    withheld: Collection[str] = CONTACT_COLUMNS,
) -> DataFrame:
    """Export store B's customers with standardized column names and without contact details.

    Writes Parquet to a new folder and returns the exported rows.
    """
    customers = SourceFolder(spark, source_dir).read(B_CUSTOMERS)
    export_df = drop_columns(rename_columns(customers, renames), withheld)
    export_dir = export_dir or new_scratch_path(spark, "customer-export")
    export_df.write.parquet(export_dir)
    return spark.read.schema(export_df.schema).parquet(literal_path(export_dir))
