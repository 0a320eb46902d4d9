"""A versioned Parquet table updated through atomic loads."""

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import format_column_list, quote_name
from tillhouse.operators.dedup import keep_latest
from tillhouse.storage.files import HadoopFileSystem, literal_path
from tillhouse.storage.frames import Schema, to_ddl, create_small_df, write_parquet

COMMITS_FOLDER = "_commits"
LOAD_COLUMN = "_load"
FULL = "full"
CHANGES = "changes"
MERGED = "merged"
COMPACTED_FILE_BYTES = 128 * 2**20


class Load(NamedTuple):
    """A committed write to a table."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def first(self) -> int:
        """The number of the oldest load that this load covers."""
        if self.kind.startswith(MERGED):
            return int(self.kind.removeprefix(MERGED))
        return 0 if self.kind == FULL else self.number


class Table:
    """A single-writer Parquet table stored as one subfolder per load.

    A load is committed by creating an empty marker file with its name in `_commits`. Each attempt
    writes to its own folder, so an interrupted write is invisible to readers and never blocks a
    retry. A full load supersedes all earlier loads, and a compacted load supersedes its inputs.
    With a `key`, which must be non-null, rows are upserted, so an update writes only changed rows.

    A label identifies a load's input and makes retries idempotent. It is a run date, or a series
    name and sequence number, such as "stream.000000007". Labels must increase within a series.
    """

    compact_after = 30
    """Small loads are compacted once the number of active loads exceeds this threshold."""
    compression = "zstd"

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = tuple(key)
        self._files = HadoopFileSystem(spark, path)

    def loads(self, before: str | None = None) -> list[Load]:
        """Return the active loads, oldest first, optionally as they were before a label."""
        loads = []
        for load in reversed(self._committed()):
            is_superseded = bool(loads) and load.number >= loads[0].first
            if not is_superseded and (before is None or load.label < before):
                loads.insert(0, load)
        return loads

    def version(self) -> int:
        """Return the table version, or 0 before the first load. Compaction does not change it."""
        data_loads = (
            load for load in self._committed() if not load.kind.startswith(MERGED)
        )
        return max((load.number for load in data_loads), default=0)

    def holds(self, label: str) -> bool:
        """Check if a label is committed. A full load also covers earlier labels in its series."""
        return any(
            label <= load.label if load.kind == FULL else label == load.label
            for load in self._series_of(label)
        )

    def was_replaced_after(self, version: int) -> bool:
        """Check for a full load after `version`, which may have changed previously read rows."""
        return any(
            load.kind == FULL and load.number > version for load in self._committed()
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one before a label. Empty before the first load."""
        return self._latest(self.loads(before)).drop(LOAD_COLUMN)

    def read_between(self, after: int, through: int) -> DataFrame:
        """Read rows written in the version range (after, through], skipping loads outside it."""
        loads = [
            load
            for load in self.loads()
            if after < load.number and load.first <= through
        ]
        df = self._scan(self._folders(loads))
        return df.filter(f"{LOAD_COLUMN} BETWEEN {after + 1} AND {through}").drop(
            LOAD_COLUMN
        )

    def read_matching(self, keys_df: DataFrame, condition: str = "true") -> DataFrame:
        """Read the rows matching `keys_df`, so that a merge sorts only the affected rows.

        A `condition` on key columns is pushed down to the scan.
        """
        loads = self.loads()
        df = self._scan(self._folders(loads)).filter(condition)
        df = df.join(keys_df, keys_df.columns, "left_semi")
        if self.key and len(loads) > 1:
            df = keep_latest(df, self.key, [LOAD_COLUMN])
        return df.drop(LOAD_COLUMN)

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by the first load with the given label."""
        loads = [load for load in self._committed() if load.label == label]
        return self._scan(self._folders(loads[:1])).drop(LOAD_COLUMN)

    def as_sql(self) -> str:
        """Return a SQL query that reads the current snapshot from any Spark session."""

        def build_scan_sql(loads: Sequence[Load]) -> str:
            paths = [
                literal_path(self._files.absolute(folder))
                for folder in self._folders(loads)
            ]
            columns = format_column_list([*self.schema, LOAD_COLUMN])
            scans = (
                f"SELECT {columns} FROM parquet.{quote_name(path)}" for path in paths
            )
            return " UNION ALL ".join(scans)

        loads = self.loads()
        if not (scan_sql := build_scan_sql(loads)):
            null_exprs = [
                f"cast(NULL AS {t}) AS {quote_name(c)}" for c, t in self.schema.items()
            ]
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        query = f"SELECT {format_column_list(self.schema)} FROM ({scan_sql}) stored"
        if self.key and len(loads) > 1:
            key_match = " AND ".join(
                f"stored.{c} = later.{c}" for c in map(quote_name, self.key)
            )
            query += f" ANTI JOIN ({build_scan_sql(loads[1:])}) later ON {key_match}"
            query += f" AND stored.{LOAD_COLUMN} < later.{LOAD_COLUMN}"
        return query

    def arranged(self, df: DataFrame) -> DataFrame:
        """Hook for repartitioning rows to minimize output files. A no-op by default."""
        return df

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, or upsert them by key. A no-op if the label is already committed."""
        if label and any(load.label >= label for load in self._series_of(label)):
            if self.holds(label):
                return
            raise ValueError(
                f"{self.path} already holds a load that comes after {label}"
            )
        number = self._write(df, CHANGES, label)
        if (
            number > self.compact_after
            and len(loads := self.loads()) > self.compact_after
        ):
            # To limit write amplification, compact a load once later loads total at least its size.
            sizes = [self._files.size(load.path) for load in loads]
            small_indices = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            self._merge(loads[next(small_indices, -2) :])

    def append_rows(self, rows: Sequence[tuple], label: str = "") -> None:
        """Append a few Python tuples, such as log entries, as a single file."""
        self.append(create_small_df(self.spark, self.schema, rows).coalesce(1), label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, FULL, label)

    def correct(self, df: DataFrame) -> None:
        """Overwrite an already loaded table, preserving its committed labels."""
        self.replace(df, self.loads()[-1].label)

    def compact(self) -> None:
        """Compact the table into a single load with fewer, larger files."""
        if len(loads := self.loads()) > 1:
            self._merge(loads)

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot."""
        return self._folders(self.loads())

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted load folders. Assumes no write is in progress."""
        folders = {
            f"{self.path}/{name}" for name in self._files.find(self.path, "[0-9]*")
        }
        return sorted(folders - {load.path for load in self.loads()})

    def _committed(self) -> list[Load]:
        loads = []
        for name in self._files.find(f"{self.path}/{COMMITS_FOLDER}", "[0-9]*"):
            number, kind, _, label = name.split("_", 3)
            loads.append(Load(int(number), kind, label, f"{self.path}/{name}"))
        return sorted(loads)

    def _series_of(self, label: str) -> list[Load]:
        series = label.rpartition(".")[0]
        return [
            load
            for load in self._committed()
            if load.label.rpartition(".")[0] == series
        ]

    def _folders(self, loads: Sequence[Load]) -> list[str]:
        return [load.path for load in loads]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self.schema, LOAD_COLUMN: "int"}
        if not folders:
            return create_small_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema))
        return reader.parquet(*map(literal_path, folders), recursiveFileLookup=True)

    def _latest(self, loads: Sequence[Load]) -> DataFrame:
        """Drop superseded rows by anti-joining later loads, avoiding a shuffle if they're small."""
        df = self._scan(self._folders(loads))
        if self.key and len(loads) > 1:
            later_df = self._scan(self._folders(loads[1:]))
            key_match = [df[name] == later_df[name] for name in self.key]
            df = df.join(
                later_df, [*key_match, df[LOAD_COLUMN] < later_df[LOAD_COLUMN]], "anti"
            )
        return df

    def _merge(self, loads: Sequence[Load]) -> None:
        df = self._latest(loads)
        target = math.ceil(
            sum(map(self._files.size, self._folders(loads))) / COMPACTED_FILE_BYTES
        )
        num_files = max(min(target, len(df.inputFiles())), 1)
        self._write(
            df.coalesce(num_files), f"{MERGED}{loads[0].first}", loads[-1].label
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> int:
        number = max((load.number for load in self._committed()), default=0) + 1
        name = f"{number:06d}_{kind}_{uuid.uuid4().hex[:8]}_{label}"
        casts = [
            f"cast({quote_name(c)} AS {t}) AS {quote_name(c)}"
            for c, t in self.schema.items()
        ]
        load_expr = (
            LOAD_COLUMN if kind.startswith(MERGED) else f"{number} AS {LOAD_COLUMN}"
        )
        self._save(
            df.selectExpr(*casts, load_expr), self._files.claim(f"{self.path}/{name}")
        )
        self._commit(name)
        return number

    def _save(self, df: DataFrame, folder: str) -> None:
        write_parquet(df, folder, compression=self.compression)

    def _commit(self, name: str) -> None:
        self._files.touch(f"{self.path}/{COMMITS_FOLDER}/{name}")
