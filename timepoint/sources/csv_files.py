"""Read CSV files with per-file headers from a table of file contents or from a directory.

Spark's CSV source is unsuitable for timetable feeds: it applies one header to all files, cannot
distinguish an empty field from a truncated record, and reads each file in a single task in
multiline mode. This module therefore parses the text with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    assert_true,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
)

from timepoint.execution import estimate_input_bytes, materialize, shuffle_partitions
from timepoint.operators.ordered import OrderedGroups
from timepoint.sources import files

# A field that starts with a quote extends to the closing quote. Quotes elsewhere are literal.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# A quote still open after this many bytes is malformed and would consume the rest of the file.
_LONGEST_RECORD_BYTES = 2**28


class CsvFiles(Protocol):
    """A collection of CSV files. Empty lines are skipped, and the first record is the header."""

    def paths(self) -> DataFrame:
        """Return the ``file_path`` of every file, including empty files."""

    def headers(self, file_name: str) -> DataFrame:
        """Return ``file_path`` and the ``header`` array for each matching file with a header."""

    def records(self, file_name: str, names: Sequence[str]) -> DataFrame:
        """Return the records of matching files, with ``file_path`` and a 1-based ``record_no``.

        Each of ``names`` is a string column, null if the header or the record lacks that field. The
        ``index`` struct distinguishes the two cases: it is null for names missing from the header.
        ``surplus`` is the record's field count minus the header's, negative for a truncated record.
        """

    def size_in_bytes(self) -> int:
        """Return the total stored size of all files."""


@dataclass(frozen=True)
class CsvTextTable:
    """CSV files stored one per row in the ``file_path`` and ``file_text`` columns of a table.

    Each file is a single value, so one task splits it into records, which are then repartitioned.
    """

    texts: DataFrame

    def paths(self) -> DataFrame:
        return self.texts.select("file_path")

    def headers(self, file_name: str) -> DataFrame:
        return self._with_header(file_name).select("file_path", "header").dropna()

    def records(self, file_name: str, names: Sequence[str]) -> DataFrame:
        exploded = posexplode(regexp_extract_all("text", lit(_RECORD), 0))
        records = (
            self._with_header(file_name)
            .select("file_path", "text", *_get_header_layout(names))
            .select(
                "file_path", "index", "width", exploded.alias("record_no", "record")
            )
        )
        num_partitions = shuffle_partitions(records.sparkSession)
        records = records.repartition(
            num_partitions, "file_path", expr("record_no DIV 64")
        )
        return _extract_columns(records.filter("record_no > 0"), names)

    def size_in_bytes(self) -> int:
        return estimate_input_bytes(self.texts)

    def _with_header(self, file_name: str) -> DataFrame:
        matching_files = self.texts.filter(col("file_path").endswith(f"/{file_name}"))
        first_record = regexp_extract("text", _RECORD, 0)
        return matching_files.select(
            "file_path", regexp_replace("file_text", _BYTE_ORDER_MARK, "").alias("text")
        ).withColumn("header", when(first_record != "", _parse_header(first_record)))


class CsvDirectory:
    """CSV files under a directory, with paths relative to it. Large files are read in blocks."""

    def __init__(self, spark: SparkSession, path: str, recursive: bool = True) -> None:
        self._spark = spark
        self._path = path
        self._trees = (
            [path, *_find_hidden_path_globs(spark, path)] if recursive else None
        )
        self._root = files.get_absolute_path(spark, path).rstrip("/") + "/"
        self._split_files: dict[str, tuple[DataFrame, DataFrame]] = {}

    def paths(self) -> DataFrame:
        # A scan skips zero-byte files, so take the paths from Spark's file listing instead.
        jvm = self._spark._jvm
        to_scala_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
        input_files = to_scala_seq(self._read("*")._jdf.inputFiles())
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        uris = self._spark._jsparkSession.createDataset(
            input_files, string_encoder
        ).toDF()
        return DataFrame(uris, self._spark).select(
            self._relative("value").alias("file_path")
        )

    def headers(self, file_name: str) -> DataFrame:
        headers, _ = self._split(file_name)
        return headers

    def records(self, file_name: str, names: Sequence[str]) -> DataFrame:
        headers, records = self._split(file_name)
        return _extract_columns(
            records.join(
                headers.select("file_path", *_get_header_layout(names)), "file_path"
            ),
            names,
        )

    def size_in_bytes(self) -> int:
        return estimate_input_bytes(self._read("*"))

    def _read(self, name_pattern: str) -> DataFrame:
        paths = self._trees or f"{self._path}/{name_pattern}"
        return self._spark.read.text(
            paths, lineSep="\n", pathGlobFilter=name_pattern, recursiveFileLookup=True
        )

    def _relative(self, uri_column: str) -> Column:
        encoded_path = regexp_replace(uri_column, r"\A[^:]+:(//[^/]*)?", "")
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return substr(path, lit(len(self._root) + 1))

    def _split(self, file_name: str) -> tuple[DataFrame, DataFrame]:
        """Return the headers and data records of matching files, cached by file name."""
        if file_name not in self._split_files:
            # The text source already strips the byte order mark.
            lines = self._read(file_name).select(
                self._relative("_metadata.file_path").alias("file_path"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("line"),
                col("value").alias("text"),
            )
            # Blocks and line IDs depend on cluster size; materialize so that all passes agree.
            records = _number_records(materialize(lines))
            headers = records.filter("record_no = 0").select(
                "file_path", _parse_header(col("record")).alias("header")
            )
            self._split_files[file_name] = materialize(headers), records.filter(
                "record_no > 0"
            )
        return self._split_files[file_name]


def _find_hidden_path_globs(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield globs for hidden folders, which Spark skips unless they are passed explicitly."""
    while files.count_glob_matches(spark, f"{path}/*/*"):
        if files.count_glob_matches(spark, f"{path}/[._]*/*"):
            yield f"{path}/[._]*"
        path += "/*"


def _number_records(lines: DataFrame) -> DataFrame:
    """Number the records in each file. Files with exactly one record per line need no shuffle."""
    non_empty = lines.withColumn("record", _strip_carriage_return(col("text"))).filter(
        "record != ''"
    )
    block_stats = non_empty.groupBy("file_path", "block").agg(
        count("*").alias("records"),
        F.min("line").alias("first_line"),
        expr("max(line) - min(line) >= count(*)").alias("has_gaps"),
        bool_or(_ends_inside_quotes(col("text"))).alias("spans_lines"),
    )
    file_window = Window.partitionBy("file_path")
    record_offset = F.sum("records").over(file_window.orderBy("block")) - col("records")
    blocks = materialize(
        block_stats.select(
            "file_path",
            "block",
            (record_offset - col("first_line")).alias("shift"),
            bool_or(expr("has_gaps OR spans_lines"))
            .over(file_window)
            .alias("irregular"),
        )
    )
    regular_records = non_empty.join(
        blocks.filter("NOT irregular"), ["file_path", "block"]
    ).selectExpr("file_path", "line + shift AS record_no", "record")
    irregular_blocks = blocks.filter("irregular")
    if irregular_blocks.isEmpty():
        return regular_records
    assembled = _assemble_multiline_records(
        lines.join(irregular_blocks, "file_path", "left_semi")
    )
    return regular_records.unionByName(materialize(assembled))


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble and number the records of files with empty lines or quoted line breaks.

    Whether a line ends inside quotes depends on whether it starts inside them. Each line preserves,
    toggles or unconditionally resets this quote state. A line's starting state is therefore the
    state at the last reset, toggled once for each toggling line since then.
    """
    text = col("text")
    open_from_outside = _ends_inside_quotes(text)
    open_from_inside = ~text.contains('"') | _ends_inside_quotes(concat(lit('"'), text))
    toggles = (open_from_outside & ~open_from_inside).cast("int")
    reset_state = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") + col("flips"),
    )
    starts_unquoted = (coalesce("state_set", lit(0)) + col("flips") - toggles) % 2 == 0
    is_empty = starts_unquoted & (_strip_carriage_return(text) == "")

    file_groups = OrderedGroups.of(lines, ["file_path"], ["block", "line"])
    lines = file_groups.running_sum(lines, "flips", toggles)
    lines = file_groups.nearest_before(lines, "state_set", reset_state).filter(
        ~is_empty
    )
    lines = file_groups.running_sum(lines, "records_begun", starts_unquoted.cast("int"))
    lines = file_groups.nearest_before(
        lines, "begun_in", when(starts_unquoted, col("block"))
    )
    within_limit = starts_unquoted | (
        col("block") - col("begun_in") <= _LONGEST_RECORD_BYTES
    )
    error_message = concat(lit("A quote is not closed in "), "file_path")
    lines = lines.filter(assert_true(within_limit, error_message).isNull())
    record_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    return lines.groupBy("file_path", expr("records_begun - 1 AS record_no")).agg(
        _strip_carriage_return(array_join(record_lines, "\n")).alias("record")
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _get_header_layout(names: Sequence[str]) -> list[Column]:
    """Return each name's index in ``header`` (the last if duplicated) and the column count."""
    width = size("header")
    reverse_positions = {
        name: array_position(reverse("header"), name).cast("int") for name in names
    }
    indices = (
        when(pos > 0, width - pos).alias(name)
        for name, pos in reverse_positions.items()
    )
    return [struct(*indices).alias("index"), width.alias("width")]


def _extract_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    raw_fields = records.withColumn("fields", _fields(col("record"))).select(
        "file_path",
        expr("BIGINT(record_no) AS record_no"),
        "index",
        expr("size(fields) - width AS surplus"),
        *(get("fields", f"index.{name}").alias(name) for name in names),
    )
    return raw_fields.withColumns({name: _unquote(col(name)) for name in names})


def _fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), quoted).otherwise(split(record, ","))


def _unquote(text: Column) -> Column:
    inner = regexp_replace(text, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return when(text.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        text
    )


def _parse_header(record: Column) -> Column:
    return transform(_fields(record), _unquote)
