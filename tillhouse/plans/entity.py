"""Silver entity types, which define how source rows are conformed and merged into a table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import midnight_utc
from tillhouse.operators import merges
from tillhouse.operators.columns import (
    add_composite_keys,
    derive_columns,
    add_audit_columns,
    normalize_text,
)
from tillhouse.operators.dedup import keep_first, keep_latest
from tillhouse.operators.joins import HotKeyObserver, split_by_bloom_filter
from tillhouse.operators.rules import Rules, flag_invalid_rows
from tillhouse.sources.schemas import SourceTable
from tillhouse.storage.frames import Schema
from tillhouse.storage.layouts import HistoryTable, HotKeyTrackingTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

SOURCE_DATE_PREFIX = "src_"
LARGE_LOAD_ROWS = 200_000
"""Below this row count, shuffling the whole load is faster than first scanning for key conflicts."""


@dataclass(frozen=True, kw_only=True, eq=False)
class Entity(ABC):
    """A silver table definition. Its methods take source rows in the common data model.

    Rows with the same `batch_date` form one load, and their audit timestamps are midnight UTC.
    """

    name: str
    sources: tuple[SourceTable, ...]
    schema: Schema
    """The table schema. The first column is the key."""
    rules: Rules
    """Data-quality rules. A row that fails any of them is quarantined."""
    composed_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """Maps each composite primary or foreign key to the id columns it is built from."""
    tidied: tuple[str, ...] = ()
    parsed: Mapping[str, str] = field(default_factory=dict)
    """Expressions that parse string columns into their target types."""
    recency: str | None = "modified_date"
    """The source column used to pick the latest row per key and load. None keeps duplicates."""

    @property
    def key(self) -> str:
        return next(iter(self.schema))

    def table(self, spark: SparkSession, path: str) -> Table:
        """Return the entity's table at `path`, with the storage layout for its merge strategy."""
        return Table(spark, path, self.schema)

    def conform(self, df: DataFrame, *, several_loads: bool = False) -> DataFrame:
        """Conform source rows to the silver schema, before they are merged into the table."""
        df = add_composite_keys(df, self.composed_keys)
        if self.recency:
            dedup_keys = [self.key, "batch_date"] if several_loads else [self.key]
            df = keep_latest(df, dedup_keys, self._precedence())
        return self._finish(df)

    @abstractmethod
    def merge(self, table: Table, df: DataFrame, label: str) -> None:
        """Merge one load into the target table."""

    @abstractmethod
    def replay(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the result of merging all loads in date order, without writing the table.

        Passing only the required `columns` may avoid reading the others.
        """

    def replay_current(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the result of `replay`, excluding expired versions."""
        return self.replay(df, columns)

    def _settle(
        self,
        load_df: DataFrame,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
        *,
        only: DataFrame | None = None,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        """Convert a load, or its subset `only`, to silver rows using `resolve_conflicts`.

        A row has no conflict if its key is unique within the load and absent from `stored`.
        In a large load, such rows are conformed directly, and only the remaining rows are shuffled.
        """
        df = add_composite_keys(load_df if only is None else only, self.composed_keys)
        if load_df.count() < LARGE_LOAD_ROWS:
            return resolve_conflicts(df)
        key_counts = (
            add_composite_keys(load_df, self.composed_keys).groupBy(self.key).count()
        )
        duplicate_keys = key_counts.filter("count > 1").select(self.key)
        conflict_keys = materialize(
            duplicate_keys
            if stored is None
            else duplicate_keys.union(stored.select(self.key))
        )
        conflicts_df, unique_df = split_by_bloom_filter(
            df, conflict_keys, [self.key], conflict_keys.count()
        )
        return resolve_conflicts(conflicts_df).unionByName(self._finish(unique_df))

    def _precedence(self, columns: Sequence[str] = ()) -> list[str]:
        """Return the sort keys for deduplicating a load: recency, then raw values. Highest is kept.

        Rows still tied after the last required column are indistinguishable to the caller, so
        later columns are neither compared nor read.
        """
        source_columns = [
            name for name in self.sources[0].common_names if name != "batch_date"
        ]
        required_columns = {
            name.removeprefix(SOURCE_DATE_PREFIX) for name in columns or self.schema
        }
        last_index = max(
            i
            for i, name in enumerate(source_columns)
            if name in required_columns or name in self.rules
        )
        return list(
            dict.fromkeys(
                [
                    self.parsed.get(self.recency, self.recency),
                    *source_columns[: last_index + 1],
                ]
            )
        )

    def _finish(self, df: DataFrame) -> DataFrame:
        source_dates = {
            name: name.removeprefix(SOURCE_DATE_PREFIX)
            for name in self.schema
            if name.startswith(SOURCE_DATE_PREFIX)
        }
        df = normalize_text(
            derive_columns(df, {**self.parsed, **source_dates}), self.tidied
        )
        df = flag_invalid_rows(df, self.rules)
        if "inserted_date" in self.schema:
            df = add_audit_columns(df, midnight_utc("batch_date"))
        return df.selectExpr(*self.schema)

    def _only(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.selectExpr(*(columns or self.schema))


@dataclass(frozen=True, kw_only=True, eq=False)
class HistoryEntity(Entity):
    """An SCD Type 2 table. A tracked column change expires the current row and adds a version."""

    tracked: tuple[str, ...]
    null_safe: bool = False
    """Whether a transition to or from null counts as a change."""

    def table(self, spark: SparkSession, path: str) -> HistoryTable:
        return HistoryTable(spark, path, self.schema)

    def merge(self, table: HistoryTable, df: DataFrame, label: str) -> None:
        # A daily label can't identify what a stream has merged; reprocessing would revert history.
        if "." not in label and any("." in load.label for load in table.loads()[-1:]):
            raise ValueError(
                f"a stream feeds {table.path}, so scheduled loads no longer can"
            )
        table.append(self.next_versions(table, df), label)

    def next_versions(self, table: HistoryTable, df: DataFrame) -> DataFrame:
        """Return the rows to write for a load, reading only the table's current versions.

        Current versions whose key is not in the load are carried over without a shuffle.
        """
        incoming_df = add_composite_keys(df, self.composed_keys)
        candidates_df = unmatched_df = table.read_current()
        if table.loads():
            candidates_df, unmatched_df = split_by_bloom_filter(
                candidates_df, incoming_df, [self.key], incoming_df.count()
            )

        def build_versions(conflicts_df: DataFrame) -> DataFrame:
            load_df = self.conform(conflicts_df)
            return merges.next_versions(
                candidates_df, load_df, self.key, self.tracked, self.null_safe
            )

        return self._settle(df, build_versions, stored=candidates_df).unionByName(
            unmatched_df
        )

    def replay(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        loads_df = self.conform(df, several_loads=True)
        history_df = merges.replay_history(
            loads_df, self.key, self.tracked, self.null_safe
        )
        return self._only(history_df, columns)

    def replay_current(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        loads_df = self.conform(df, several_loads=True)
        current_df = merges.replay_current(
            loads_df, self.key, self.tracked, self.null_safe
        )
        return self._only(current_df, columns)


@dataclass(frozen=True, kw_only=True, eq=False)
class InsertOnlyEntity(Entity):
    """Keeps the rows from each key's first load. Later loads never update existing rows."""

    uneven_key: str | None = None
    """A potentially skewed foreign key, where one value may cover a large share of the rows."""

    def table(self, spark: SparkSession, path: str) -> Table:
        if self.uneven_key:
            return HotKeyTrackingTable(spark, path, self.schema, self.uneven_key)
        return super().table(spark, path)

    def merge(self, table: Table, df: DataFrame, label: str) -> None:
        table.append(self._inserts(table, df, self.conform), label)

    def merge_several(self, table: Table, df: DataFrame, label: str) -> None:
        """Merge any number of loads into the target table in a single write."""
        table.append(self._inserts(table, df, self.replay), label)

    def replay(
        self,
        df: DataFrame,
        columns: Sequence[str] = (),
        watch: HotKeyObserver | None = None,
    ) -> DataFrame:
        """Replay all loads. Keeping duplicates needs a key scan first, which `watch` can share."""
        if not self.recency:
            return self._only(
                merges.replay_inserts(self.conform(df), self.key, watch), columns
            )
        df = add_composite_keys(df, self.composed_keys)
        dedup_keys = [self.key]
        if self.key not in self.composed_keys:
            # A non-composite key may be null. Nulls never match, so each load inserts one such row.
            df = derive_columns(
                df, {"_unmatched_in": f"if({self.key} IS NULL, batch_date, NULL)"}
            )
            dedup_keys.append("_unmatched_in")
        sort_exprs = [
            "batch_date",
            *(f"{column} DESC" for column in self._precedence(columns)),
        ]
        return self._only(self._finish(keep_first(df, dedup_keys, sort_exprs)), columns)

    def _inserts(
        self,
        table: Table,
        df: DataFrame,
        resolve_conflicts: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        new_df = self._unstored(table, df)
        return (
            self._settle(df, resolve_conflicts, only=new_df)
            if self.recency
            else resolve_conflicts(new_df)
        )

    def _unstored(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.loads():
            return df
        return merges.get_new_rows(
            table.read(), add_composite_keys(df, self.composed_keys), self.key
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class UpsertEntity(Entity):
    """Keeps the latest row per key. Incoming rows older than the existing row are ignored."""

    def table(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, path, self.schema, [self.key])

    def merge(self, table: Table, df: DataFrame, label: str) -> None:
        incoming_keys = (
            add_composite_keys(df, self.composed_keys).selectExpr(self.key).distinct()
        )
        version_column = self._stored_name(self.recency)
        existing_df = materialize(
            table.read_matching(incoming_keys).select(
                self.key, version_column, "inserted_date"
            )
        )

        def build_upserts(conflicts_df: DataFrame) -> DataFrame:
            return merges.get_upsert_rows(
                existing_df, self.conform(conflicts_df), self.key, version_column
            )

        table.append(self._settle(df, build_upserts, stored=existing_df), label)

    def replay(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        version_column, *tie_breakers = map(
            self._stored_name, self._precedence(columns)
        )
        required_columns = [
            self.key,
            "inserted_date",
            version_column,
            *tie_breakers,
            *(columns or self.schema),
        ]
        loads_df = self._finish(add_composite_keys(df, self.composed_keys)).selectExpr(
            *dict.fromkeys(required_columns)
        )
        return self._only(
            merges.replay_upserts(loads_df, self.key, version_column, tie_breakers),
            columns,
        )

    def _stored_name(self, source_column: str) -> str:
        prefixed = SOURCE_DATE_PREFIX + source_column
        return prefixed if prefixed in self.schema else source_column


@dataclass(frozen=True, kw_only=True, eq=False)
class SnapshotEntity(Entity):
    """A full-refresh table. Each load is a complete, unbatched snapshot that overwrites it."""

    recency: None = None

    def merge(self, table: Table, df: DataFrame, label: str) -> None:
        table.replace(self.conform(df), label)

    def replay(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        return self._only(self.conform(df), columns)
