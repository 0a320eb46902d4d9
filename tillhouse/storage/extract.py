"""Bronze storage for one source table: the live extract and a dated archive of earlier ones."""

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import quote_text
from tillhouse.storage.files import HadoopFileSystem, literal_path
from tillhouse.storage.frames import Schema, to_ddl, create_small_df, write_parquet

RUN_MARKER = "_RUN_"
EXPIRY_MARKER = "_EXPIRED_"
TARGET_NOTE = "_TARGET"
ARCHIVE_FOLDERS = "archive/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


class StoredExtract(NamedTuple):
    """An extract's folder, relative to the store's folder, and its run date."""

    folder: str
    run_day: date


class Extract:
    """A live extract at `store_folder/name`, archived to `store_folder/archive/yyyy/MM/dd/name`.

    The archive path uses the date of the run that replaced the extract. A marker file in each
    extract identifies the run that wrote it.
    """

    def __init__(
        self, spark: SparkSession, store_folder: str, name: str, schema: Schema
    ) -> None:
        self.spark = spark
        self.store_folder = store_folder
        self.name = name
        self.schema = schema
        self.live_path = f"{store_folder}/{name}"
        self._files = HadoopFileSystem(spark, store_folder)

    def holds(self, run_day: date) -> bool:
        """Return whether the live extract was written for `run_day`."""
        return self._files.exists(f"{self.live_path}/{RUN_MARKER}{run_day}")

    def read(self, run_day: date) -> DataFrame:
        """Read the live or archived extract for `run_day`; the result is empty if there is none."""
        folders = [self.name]
        if not self.holds(run_day):
            folders = [
                extract.folder
                for extract in self.stored()
                if extract.run_day == run_day
            ]
        return self.read_folders(folders)

    def read_live(self) -> DataFrame:
        """Read the live extract; the result is empty if none has been written yet."""
        return self.read_folders(
            [self.name] if self._files.exists(self.live_path) else []
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given extract folders, as listed by `stored`."""
        if not folders:
            return create_small_df(self.spark, self.schema)
        paths = [literal_path(f"{self.store_folder}/{folder}") for folder in folders]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def replace(self, df: DataFrame, run_day: date) -> None:
        """Stage a new extract, archive the live one, then promote the staged one to live.

        Archiving renames a folder, so it copies no data. A rerun for the same day moves the earlier
        attempt to a `-replaced` folder and leaves that day's archive unchanged.
        """
        self.finish_corrections()
        staging_path = self._write_aside(df)
        self._files.touch(f"{staging_path}/{RUN_MARKER}{run_day}")
        if self.holds(run_day):
            self._files.move(self.live_path, f"{staging_path}-replaced")
        elif self._files.exists(self.live_path):
            archive_path = f"{self.store_folder}/archive/{run_day:%Y/%m/%d}/{self.name}"
            self._files.move(self.live_path, archive_path)
        self._files.move(staging_path, self.live_path)

    def correct(self, folder: str, df: DataFrame) -> None:
        """Overwrite a live or archived extract with `df`, preserving its run date."""
        staging_path = self._write_aside(df)
        target_path = f"{self.store_folder}/{folder}"
        for marker in self._files.find(target_path, f"{RUN_MARKER}*"):
            self._files.touch(f"{staging_path}/{marker}")
        self._files.write_text(f"{staging_path}/{TARGET_NOTE}", folder)
        self._files.move(target_path, f"{staging_path}-replaced")
        self._files.move(staging_path, target_path)

    def finish_corrections(self) -> None:
        """Complete any correction that was interrupted between its two renames."""
        for marker in self._files.find(
            self.store_folder, f"_attempts/{self.name}-*/{TARGET_NOTE}"
        ):
            staging_path = (
                f"{self.store_folder}/{marker.removesuffix(f'/{TARGET_NOTE}')}"
            )
            if self._files.exists(f"{staging_path}-replaced"):
                folder = self._files.read_text(f"{staging_path}/{TARGET_NOTE}")
                self._files.move(staging_path, f"{self.store_folder}/{folder}")

    def unused_folders(self) -> list[str]:
        """List replaced and abandoned staging folders. Only valid while no write is in progress."""
        staging_folders = self._files.find(
            self.store_folder, f"_attempts/{self.name}-*"
        )
        return [f"{self.store_folder}/{folder}" for folder in staging_folders]

    def expire(self, cutoff: date) -> list[str]:
        """Return archive folders dated before `cutoff`; if any, mark the archive as incomplete."""
        archived = self._files.find(self.store_folder, f"{ARCHIVE_FOLDERS}/{self.name}")
        expired = [
            f"{self.store_folder}/{f}"
            for f in archived
            if _parse_archive_date(f) < cutoff
        ]
        if expired and self.is_whole():
            self._files.touch(f"{self.store_folder}/archive/{EXPIRY_MARKER}{self.name}")
        return expired

    def is_whole(self) -> bool:
        """Return whether the archive is complete, meaning no extract has ever expired."""
        return not self._files.exists(
            f"{self.store_folder}/archive/{EXPIRY_MARKER}{self.name}"
        )

    def stored(self) -> list[StoredExtract]:
        """List all extracts, oldest first. Those without a run marker use their archive date."""
        archive_glob = f"{ARCHIVE_FOLDERS}/{self.name}"
        run_days = {
            f: _parse_archive_date(f)
            for f in self._files.find(self.store_folder, archive_glob)
        }
        for pattern in (archive_glob, self.name):
            for marker in self._files.find(
                self.store_folder, f"{pattern}/{RUN_MARKER}*"
            ):
                folder, iso_date = marker.split(f"/{RUN_MARKER}")
                run_days[folder] = date.fromisoformat(iso_date)
        return [
            StoredExtract(folder, run_days[folder])
            for folder in sorted(run_days, key=run_days.get)
        ]

    def read_stored(self) -> DataFrame:
        """Read all extracts in one scan, adding `folder` and `run_day` columns."""
        extracts = self.stored()
        metadata_schema = {"folder": "string", "run_day": "date"}
        if not extracts:
            return create_small_df(self.spark, {**self.schema, **metadata_schema})
        # A file's last five parent folders either form an archive path or end in the live folder.
        parent_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -6), '/', 5)"
        )
        folder_expr = f"if({parent_expr} LIKE 'archive/____/__/__/%', {parent_expr}, {quote_text(self.name)})"
        return (
            self.read_folders([extract.folder for extract in extracts])
            .selectExpr("*", f"{folder_expr} AS folder")
            .join(create_small_df(self.spark, metadata_schema, extracts), "folder")
        )

    def _write_aside(self, df: DataFrame) -> str:
        staging_path = self._files.claim(
            f"{self.store_folder}/_attempts/{self.name}-{uuid.uuid4().hex}"
        )
        write_parquet(df, staging_path)
        return staging_path


def _parse_archive_date(archive_folder: str) -> date:
    return date(*map(int, archive_folder.split("/")[1:4]))
