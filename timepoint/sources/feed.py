"""Read timetable feeds as DataFrames with ``line_no`` and one string column per field.

An empty field is ``''``. A null means that the line was truncated before that field.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    isnotnull,
    left,
    length,
    lit,
    substring_index,
    when,
)

from timepoint.execution import run_concurrently
from timepoint.schemas import FEED_FILES, FeedFile
from timepoint.sources import files
from timepoint.sources.csv_files import CsvFiles, CsvDirectory, CsvTextTable
from timepoint.sources.tables import read_table


class FeedError(ValueError):
    """Raised when a feed is missing a required file or column."""


@dataclass(frozen=True)
class Release:
    """A timetable release stored in a folder.

    Each file is either CSV, such as ``routes.txt``, or a table of pre-parsed lines, such as
    ``feed_routes.parquet``.
    """

    spark: SparkSession
    path: str

    def lines(self, feed_file: FeedFile) -> DataFrame:
        """Read one file's lines. Raises ``FeedError`` if it or a required column is missing."""
        path = self._locate(feed_file)
        header = self._header(feed_file)
        present_columns = [name for name in feed_file.columns if name in header]
        if path.endswith(".parquet"):
            lines = self.spark.read.schema(feed_file.line_schema).parquet(path)
        else:
            directory = CsvDirectory(self.spark, self.path, recursive=False)
            records = directory.records(feed_file.file_name, present_columns)
            lines = records.selectExpr("record_no AS line_no", *present_columns)
        columns = (
            (
                col(name)
                if name in present_columns
                else _get_default_value(feed_file, name).alias(name)
            )
            for name in feed_file.columns
        )
        return lines.select("line_no", *columns)

    def require(self, *feed_files: FeedFile) -> None:
        """Validate the files' headers so that an invalid load fails before writing anything."""
        run_concurrently(
            self.spark, *(partial(self._header, feed_file) for feed_file in feed_files)
        )

    def change_stamps(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each file."""
        return {
            path: files.get_file_signature(self.spark, path)
            for path in map(self._locate, FEED_FILES)
        }

    def _locate(self, feed_file: FeedFile) -> str:
        for name in (feed_file.file_name, f"{feed_file.line_table}.parquet"):
            if files.exists(self.spark, f"{self.path}/{name}"):
                return f"{self.path}/{name}"
        raise FeedError(f"{self.path} has no {feed_file.file_name}")

    def _header(self, feed_file: FeedFile) -> list[str]:
        path = self._locate(feed_file)
        if path.endswith(".parquet"):
            header = self.spark.read.parquet(path).columns
        else:
            header = list(
                self.spark.read.csv(path, multiLine=True, escape='"').first() or ()
            )
        missing = [name for name in feed_file.required if name not in header]
        if missing:
            raise FeedError(f"{path} lacks the required column(s) {', '.join(missing)}")
        return header


def open_feed_folders(spark: SparkSession, path: str) -> CsvFiles:
    """Open the feeds under ``path`` from ``feed_files.parquet``, falling back to subfolders."""
    if files.exists(spark, f"{path}/feed_files.parquet"):
        return CsvTextTable(read_table(spark, path, "feed_files"))
    return CsvDirectory(spark, path)


def read_records(source: CsvFiles, feed_file: FeedFile) -> DataFrame:
    """Read the raw fields of all files of one type, with null where a file or record lacks them."""
    records = source.records(feed_file.file_name, feed_file.columns)
    return records.select("file_path", "record_no", *feed_file.columns)


def read_folder_lines(source: CsvFiles, feed_file: FeedFile) -> DataFrame:
    """Read the lines of one file type across all feeds, tagged with their ``folder``.

    Files missing a required column are skipped.
    """

    def get_field_or_default(name: str) -> Column:
        in_header = isnotnull(f"index.{name}")
        return (
            when(in_header, col(name))
            .otherwise(_get_default_value(feed_file, name))
            .alias(name)
        )

    fields = map(get_field_or_default, feed_file.columns)
    has_required_columns = " AND ".join(
        f"index.{name} IS NOT NULL" for name in feed_file.required
    )
    return (
        source.records(feed_file.file_name, feed_file.columns)
        .filter(has_parent_folder() & expr(has_required_columns))
        .select(
            get_parent_folder().alias("folder"),
            col("record_no").alias("line_no"),
            *fields,
        )
    )


def get_missing_columns(feed_file: FeedFile) -> Column:
    """Return the required column names that are missing from ``header``."""
    return array_except(lit(list(feed_file.required)), "header")


def has_parent_folder() -> Column:
    """Return whether ``file_path`` has a parent folder."""
    return col("file_path").contains("/")


def get_parent_folder() -> Column:
    """Return the part of ``file_path`` before the last slash."""
    name_length = length(substring_index("file_path", "/", -1))
    return left("file_path", length("file_path") - name_length - 1)


def _get_default_value(feed_file: FeedFile, name: str) -> Column:
    return lit(feed_file.defaults.get(name, ""))
