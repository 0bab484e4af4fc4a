"""Test reading, auditing and loading multiple feed folders against Python's CSV reader."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests import made_up, plain_feed
from tests.compare import row_multiset, collect_column, collect_rows, sql_rows
from timepoint.operators.reports import delay_statistics
from timepoint.plans.folders import load_feed_folders
from timepoint.plans.rollups import build_rollup
from timepoint.queries import feeds, reports
from timepoint.schemas import CALENDAR, FEED_FILES, ROUTES, STOP_TIMES, STOPS, TRIPS
from timepoint.sources import csv_files
from timepoint.sources.csv_files import CsvDirectory, CsvTextTable


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(
    params=[
        "awkward table",
        "awkward directory",
        pytest.param("sample table", marks=pytest.mark.slow),
        pytest.param("empty table", marks=pytest.mark.slow),
    ]
)
def folders(request, tmp_path):
    """Return the location of the feed folders and their file contents, keyed by path."""
    fixture_name, source_type = request.param.split()
    location = request.getfixturevalue(fixture_name)
    contents = dict(sql_rows(location, "FROM feed_files"))
    return (
        write_files(tmp_path / "in box", contents)
        if source_type == "directory"
        else location
    ), contents


def filter_by_file_name(contents, file_name):
    return {
        path: text for path, text in contents.items() if path.endswith(f"/{file_name}")
    }


def reference_records(contents):
    rows = Counter()
    for path, text in filter_by_file_name(contents, "stop_times.txt").items():
        header, records = plain_feed.split(text)
        for record_no, record in enumerate(records, start=1):
            fields = plain_feed.record_to_dict(header, record)
            rows[path, record_no, *map(fields.get, STOP_TIMES.columns)] += 1
    return rows


def reference_audit(contents):
    for folder in {path.rpartition("/")[0] for path in contents if "/" in path}:
        for feed_file in FEED_FILES:
            text = contents.get(f"{folder}/{feed_file.file_name}")
            header, records = plain_feed.split(text or "")
            missing = [
                name for name in feed_file.required if header and name not in header
            ]
            errors = {
                "missing_file": text is None,
                "empty_file": not header,
                "missing_column": missing,
            }
            status = next((name for name, applies in errors.items() if applies), "ok")
            num_short = sum(len(record) < len(header) for record in records)
            num_long = sum(len(record) > len(header) for record in records)
            yield folder, feed_file.file_name, status, ",".join(missing), len(
                records
            ), num_short, num_long


def test_reads_each_timetable_file_using_its_own_header(spark, folders):
    location, contents = folders
    assert row_multiset(
        feeds.read_timetable_files(spark, location)
    ) == reference_records(contents)


def test_audit_matches_reference(spark, folders):
    location, contents = folders
    assert row_multiset(feeds.audit_feed_folders(spark, location)) == Counter(
        reference_audit(contents)
    )


def test_route_catalogue_matches_reference(spark, folders, store):
    location, contents = folders
    catalogue, rejected = Counter(), Counter()
    for path, text in filter_by_file_name(contents, "routes.txt").items():
        header, records = plain_feed.split(text)
        if header and "route_id" in header:
            folder = path.removesuffix("/routes.txt")
            rows = plain_feed.parse_valid_rows(ROUTES, text, {})
            catalogue.update(
                (folder, *row) for row in plain_feed.deduplicate_by_key(rows).values()
            )
            rejected[folder, "routes.txt"] = len(records) - len(rows)
    assert (
        row_multiset(feeds.load_route_files(spark, location, store.path)) == catalogue
    )
    assert (
        row_multiset(store.quarantine("route_catalogue").read(), "folder", "file_name")
        == rejected
    )


def test_loads_folders_and_reconciles_record_counts(spark, folders, store):
    location, contents = folders
    expected_counts = Counter()
    expected_rows = {feed_file: Counter() for feed_file in FEED_FILES}
    valid_file_counts = Counter(
        row[0] for row in reference_audit(contents) if row[2] == "ok"
    )
    parents = {TRIPS: [ROUTES], STOP_TIMES: [TRIPS, STOPS]}
    for folder in (
        folder
        for folder, count in valid_file_counts.items()
        if count == len(FEED_FILES)
    ):
        deduplicated = {}
        for feed_file in FEED_FILES:
            text = contents[f"{folder}/{feed_file.file_name}"]
            parent_keys = {
                parent.key: deduplicated[parent]
                for parent in parents.get(feed_file, [])
            }
            rows = plain_feed.parse_valid_rows(feed_file, text, parent_keys)
            deduplicated[feed_file] = plain_feed.deduplicate_by_key(rows)
            written = (
                rows if feed_file is STOP_TIMES else deduplicated[feed_file].values()
            )
            expected_rows[feed_file].update((folder, *row) for row in written)
            num_records = len(plain_feed.split(text)[1])
            counts = (
                num_records,
                len(written),
                num_records - len(rows),
                len(rows) - len(written),
            )
            expected_counts[folder, feed_file.file_name, *counts] = 1

    assert (
        row_multiset(feeds.load_feed_folders(spark, location, output_dir=store.path))
        == expected_counts
    )
    for feed_file in (ROUTES, STOPS, TRIPS, CALENDAR):
        table_df = store.table(feed_file.table).read()
        assert (
            row_multiset(table_df, "folder", *feed_file.columns)
            == expected_rows[feed_file]
        )
    expected_arrivals = Counter(
        (row[0], row[1], row[2], row[4]) for row in expected_rows[STOP_TIMES].elements()
    )
    assert (
        row_multiset(
            store.arrivals().read(), "folder", "trip_id", "scheduled_time", "stop_id"
        )
        == expected_arrivals
    )


def test_reloading_folder_overwrites_only_its_rows(frame, store):
    def load(**route_files):
        headers = {
            feed_file.file_name: ",".join(feed_file.required)
            for feed_file in FEED_FILES
        }
        rows = [
            {"file_path": f"{folder}/{name}", "file_text": text}
            for folder, routes_csv in route_files.items()
            for name, text in (headers | {"routes.txt": routes_csv}).items()
        ]
        load_feed_folders(
            CsvTextTable(frame("feed_files", rows)), date(2024, 1, 15), 1, store
        )

    initial_csv = "route_id,route_type\nold,3\nbad,bus"
    load(
        absent=initial_csv,
        changed=initial_csv,
        emptied=initial_csv,
        refused=initial_csv,
    )
    load(changed="route_id\nnew", emptied="route_id", refused="name\nnew")

    routes = sorted(collect_rows(store.table("routes").read(), "folder", "route_id"))
    assert routes == [("absent", "old"), ("changed", "new"), ("refused", "old")]
    rejected = sorted(
        collect_rows(store.quarantine("routes").read(), "folder", "record_no", "reason")
    )
    assert rejected == [
        ("absent", 2, "bad_route_type"),
        ("refused", 2, "bad_route_type"),
    ]


def test_reads_folders_that_spark_treats_as_hidden(spark, tmp_path):
    names = ["a", "_b", ".c", "a/_d", "_b/.e/f"]
    contents = {f"{name}/routes.txt": "route_id\nR1\n" for name in names} | {
        "_g/stops.txt": ""
    }
    location = write_files(tmp_path, contents | {"_SUCCESS": ""})
    assert row_multiset(feeds.audit_feed_folders(spark, location)) == Counter(
        reference_audit(contents)
    )
    assert sorted(
        collect_column(feeds.load_route_files(spark, location), "folder")
    ) == sorted(names)


def test_reports_namespace_colliding_ids_by_folder(spark, frame, store):
    def load(folder, num_arrivals):
        contents = {
            "routes.txt": "route_id\nR1",
            "stops.txt": "stop_id\nS1",
            "trips.txt": "trip_id,route_id\nT1,R1",
            "calendar.txt": "service_id",
            "stop_times.txt": "trip_id,stop_id,arrival_time"
            + "\nT1,S1,08:00:00" * num_arrivals,
        }
        rows = (
            {"file_path": f"{folder}/{name}", "file_text": contents[name]}
            for name in contents
        )
        load_feed_folders(
            CsvTextTable(frame("feed_files", rows)), date(2024, 1, 15), 1, store
        )

    load("south", 2)
    load("north:east", 3)

    expected = {("south:R1", 2): 1, ("north%3Aeast:R1", 3): 1}
    health_df = reports.sql_all_route_health(spark, store.path)
    assert row_multiset(health_df, "route_id", "total_arrivals") == expected
    arrivals_df = store.arrivals().read()
    assert (
        row_multiset(
            build_rollup(arrivals_df, store, "route"), "route_id", "total_arrivals"
        )
        == expected
    )
    assert len(row_multiset(arrivals_df, "arrival_id")) == 5
    with pytest.raises(ValueError, match="within a feed folder"):
        delay_statistics(arrivals_df)


@pytest.mark.usefixtures("as_if_large")
def test_reads_large_files_with_quoted_fields_spanning_blocks(
    spark, configure, tmp_path
):
    rng = random.Random(5)

    def generate_record(alphabet):
        return [
            "".join(rng.choices(alphabet, k=rng.randrange(9)))
            for _ in STOP_TIMES.columns
        ]

    # Fuzz the parser with fields made up mostly of quotes, delimiters and line breaks.
    fuzzed_records = [
        generate_record(['"', ",", "\n", "\r\n", "x"]) for _ in range(400)
    ] + [["a\n" * 900]]
    contents = {
        "tangled/stop_times.txt": made_up.csv_text(
            [STOP_TIMES.columns, *fuzzed_records]
        ),
        "quoted/stop_times.txt": made_up.csv_text(
            [STOP_TIMES.columns, *(generate_record('",é') for _ in range(400))]
        ),
        "gaps/stop_times.txt": "\N{BYTE ORDER MARK}stop_id,trip_id\n"
        + 'a,5" b\n\n\r\nc\n' * 300,
        "plain/stop_times.txt": "\n\nstop_id\r\n"
        + "".join(f"{n}\r\n" for n in range(900))
        + "\n",
    }
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1024,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    directory = CsvDirectory(spark, write_files(tmp_path, contents))
    records_df = directory.records("stop_times.txt", STOP_TIMES.columns)
    assert row_multiset(
        records_df, "file_path", "record_no", *STOP_TIMES.columns
    ) == reference_records(contents)


def test_unclosed_quote_in_large_file_raises(spark, configure, monkeypatch, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1024,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    monkeypatch.setattr(csv_files, "_LONGEST_RECORD_BYTES", 2048)
    location = write_files(
        tmp_path, {"a/stop_times.txt": 'trip_id\n"T1\n' + "T2\n" * 2000}
    )
    with pytest.raises(PySparkException, match="not closed in a/stop_times.txt"):
        feeds.read_timetable_files(spark, location).collect()


def test_distributes_records_of_large_csv_text_across_partitions(frame):
    long_field = 'a""\n' * 300_000
    text = f'trip_id\n"{long_field}"\n' + "".join(
        f"{number:030d}\n" for number in range(120_000)
    )
    files_df = frame(
        "feed_files", [{"file_path": "big/stop_times.txt", "file_text": text}]
    )
    records_df = CsvTextTable(files_df).records("stop_times.txt", ["trip_id"])

    rows_per_partition = row_multiset(records_df.selectExpr("spark_partition_id()"))
    assert rows_per_partition.total() == 120_001
    assert max(rows_per_partition.values()) < 20_000
    assert records_df.filter("record_no = 1").first().trip_id == 'a"\n' * 300_000
