"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from timepoint.operators.graph import BLOCK_EDGES_SETTING
from timepoint.operators.ordered import SLICE_ROWS_SETTING
from timepoint.session import build_session
from timepoint.sources import files
from timepoint.sources.store import Store

# Low thresholds that split even small groups into slices and small graphs into many blocks.
LARGE_SCALE_SETTINGS = {SLICE_ROWS_SETTING: 7, BLOCK_EDGES_SETTING: 400}

# Datasets that every query must handle correctly, with the Spark config overrides for each.
DATA_FOLDERS = {"sample": {}, "awkward": LARGE_SCALE_SETTINGS, "empty": {}}
FOLDER_NAMES = ["sample", "awkward", pytest.param("empty", marks=pytest.mark.slow)]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a half-hour time zone offset, which must not affect any result."""
    settings = {
        "spark.driver.memory": "4g",
        # C1-only JIT compilation, small pages and no checksum files speed up the many tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Xms2g -XX:MetaspaceSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to the smallest sample network."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample network with enough history for the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic network with ties, nulls, duplicates, hot keys and extreme values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_network()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides Spark config for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_overrides(settings: Mapping[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable) -> None:
    """Force the large-input code paths on small test data."""
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture(params=FOLDER_NAMES)
def data_dir(request: pytest.FixtureRequest, configure: Callable) -> str:
    """Parametrize a test over the dataset directories, applying each one's config overrides."""
    configure(DATA_FOLDERS[request.param])
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, Iterable[Mapping]], DataFrame]:
    """Return a factory that builds a DataFrame with a table's declared schema."""
    return lambda name, rows: spark.createDataFrame(made_up.arrow_table(name, rows))


@pytest.fixture
def store(spark: SparkSession, tmp_path: os.PathLike) -> Store:
    """Return an empty output store in a temporary directory."""
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def new_run(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that changes the run id, so existing files belong to an earlier run."""
    return lambda: monkeypatch.setattr(files, "_RUN_ID", uuid.uuid4().hex)


class Stopped(RuntimeError):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes a table's next publish fail once, after writing data files."""
    create_text = files.create_text
    tables_to_fail: list[str] = []

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if tables_to_fail and f"{tables_to_fail[0]}/_moves." in path:
            raise Stopped(tables_to_fail.pop())
        create_text(spark, path, text)

    monkeypatch.setattr(files, "create_text", create_text_or_fail)
    return tables_to_fail.append
