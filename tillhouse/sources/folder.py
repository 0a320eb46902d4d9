"""Source tables stored as Parquet, with one `<table>.parquet` file or folder per table."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import union_all, to_common_model
from tillhouse.parallel import parallel_map
from tillhouse.sources.schemas import BATCHED_STORE_TABLES, SourceTable
from tillhouse.storage.files import HadoopFileSystem, literal_path
from tillhouse.storage.frames import to_ddl

PORTION_BYTES = 256 * 2**30


class SchemaMismatch(ValueError):
    """Raised when a source table is missing a declared column or has an undeclared one."""


def check_columns(table: SourceTable, actual_columns: Iterable[str]) -> None:
    """Fail on schema drift, which a declared schema alone would turn into silent nulls."""
    actual_columns = set(actual_columns)
    missing = table.schema.keys() - actual_columns
    extra = actual_columns - table.schema.keys()
    if missing or extra:
        raise SchemaMismatch(
            f"{table.name}: missing columns {sorted(missing)}, extra columns {sorted(extra)}"
        )


def standardize_rows(table: SourceTable, df: DataFrame) -> DataFrame:
    """Convert rows to the common model's column names and units, and tag them with their store."""
    return to_common_model(df, table.renames, table.datasource, table.percent_columns)


def get_batch_dates(*dfs: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order, one per scheduled run."""
    dates_df = union_all(df.select("batch_date") for df in dfs).distinct()
    return sorted(row.batch_date for row in dates_df.collect())


class SourceFolder:
    """Reader for the tables in one folder. Each is listed and validated once, on first read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._tables: dict[str, DataFrame] = {}

    def read(self, table: SourceTable) -> DataFrame:
        """Read a table with its source column names."""
        if table.name not in self._tables:
            path = literal_path(f"{self.path}/{table.name}.parquet")
            check_columns(table, self.spark.read.parquet(path).columns)
            self._tables[table.name] = self.spark.read.schema(
                to_ddl(table.schema)
            ).parquet(path)
        return self._tables[table.name]

    def read_common(self, tables: Iterable[SourceTable]) -> DataFrame:
        """Read equivalent source tables, convert them to the common model and union them."""
        return union_all(
            parallel_map(
                self.spark,
                lambda table: standardize_rows(table, self.read(table)),
                tables,
            )
        )

    def stream_common(
        self, tables: Iterable[SourceTable], in_portions: bool = False
    ) -> DataFrame:
        """Stream existing and newly arriving files in the common model, like `read_common`.

        By default each micro-batch reads all available files, which keeps source batches intact. A
        job that does not need that can set `in_portions` to cap the bytes per trigger and lose less
        work if interrupted. The columns of files present at startup are validated as in `read`.
        """
        options = {"maxBytesPerTrigger": PORTION_BYTES} if in_portions else {}
        return union_all(
            standardize_rows(table, self._stream(table, options)) for table in tables
        )

    def run_days(self) -> list[date]:
        """Return the batch dates on which the stores delivered rows."""
        return get_batch_dates(
            *parallel_map(self.spark, self.read, BATCHED_STORE_TABLES)
        )

    def _stream(self, table: SourceTable, options: Mapping[str, int]) -> DataFrame:
        fs = HadoopFileSystem(self.spark, self.path)
        path = f"{self.path}/{table.name}.parquet"
        if fs.is_file(path) or fs.find(path, "[!_.]*"):
            self.read(table)
        # readStream treats a plain path as a folder, whereas a glob can also match a single file.
        pattern = f"{literal_path(self.path)}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(to_ddl(table.schema))
            .options(**options)
            .parquet(pattern)
        )
