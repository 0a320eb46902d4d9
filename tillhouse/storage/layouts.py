"""Tables with storage layouts optimized for their read patterns."""

import json
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import HotKeyObserver
from tillhouse.storage.frames import Schema, write_parquet
from tillhouse.storage.table import LOAD_COLUMN, Load, Table

_CURRENT = "versions=current"
_EXPIRED = "versions=expired"
_MONTH = "fk_date_key DIV 100 AS month"
_HOT_KEYS_FILE = "_hot_keys.json"


class HistoryTable(Table):
    """An SCD Type 2 table, partitioned into current and expired versions.

    Each load stores all current versions plus the versions it expired. An expired version is
    therefore written once and is never scanned by a merge or a dimension build.
    """

    def read_current(self) -> DataFrame:
        """Read the current versions from the latest load."""
        return self._scan(self._existing(self.loads()[-1:], _CURRENT)).drop(LOAD_COLUMN)

    def unused_folders(self) -> list[str]:
        return super().unused_folders() + self._existing(self.loads()[:-1], _CURRENT)

    def _folders(self, loads: Sequence[Load]) -> list[str]:
        return self._existing(loads, _EXPIRED) + self._existing(loads[-1:], _CURRENT)

    def _existing(self, loads: Sequence[Load], partition: str) -> list[str]:
        return list(
            filter(self._files.exists, (f"{load.path}/{partition}" for load in loads))
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        df = df.selectExpr("*", "if(is_current, 'current', 'expired') AS versions")
        write_parquet(df, folder, "versions", self.compression)


class MonthlyTable(Table):
    """A table whose loads are partitioned by the month of `fk_date_key` and sorted by that key."""

    def read_months(
        self, months: Container[int], before: str | None = None
    ) -> DataFrame:
        """Like `read`, but only for the given yyyyMM months. Other partitions are not listed."""
        folders = [
            f"{load.path}/{partition}"
            for load in self.loads(before)
            for partition in self._files.find(load.path, "month=*")
            if int(partition.removeprefix("month=")) in months
        ]
        return self._scan(folders).drop(LOAD_COLUMN)

    def arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits large months across tasks and coalesces small ones.
        return df.selectExpr("*", _MONTH).hint("rebalance", "month").drop("month")

    def _save(self, df: DataFrame, folder: str) -> None:
        sorted_df = df.selectExpr("*", _MONTH).sortWithinPartitions(
            "month", "fk_date_key"
        )
        write_parquet(sorted_df, folder, "month", self.compression)
        if not self._files.find(folder, "month=*"):
            # Write an empty file so that SQL readers can still infer the schema.
            df.limit(0).write.parquet(folder, mode="append")


class HotKeyTrackingTable(Table):
    """A table that records one column's hot keys on write, so joins can skip skew detection."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.column = column

    def hot_keys(self) -> list:
        """Return the keys that are hot in any load, a superset of the table's overall hot keys."""
        key_files = filter(
            self._files.exists, (f"{f}/{_HOT_KEYS_FILE}" for f in self.folders())
        )
        return sorted(
            {
                key
                for path in key_files
                for key in json.loads(self._files.read_text(path))
            }
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        observer = HotKeyObserver(self.column)
        super()._save(observer.over(df), folder)
        if hot_keys := observer.hot_keys():
            self._files.write_text(f"{folder}/{_HOT_KEYS_FILE}", json.dumps(hot_keys))
