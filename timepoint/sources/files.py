"""File system helpers that work on any Hadoop URI: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Embedded in file and folder names to mark them as owned by the current run.
_RUN_ID = uuid.uuid4().hex


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, relative to ``folder`` and in ascending order."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def get_file_signature(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size and modification time of a file or folder, for change detection."""
    fs, hadoop_path = _locate(spark, path)
    return (
        size_in_bytes(spark, path),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The file must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if the file already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if the destination already exists."""
    fs, source = _locate(spark, path)
    _, destination = _locate(spark, new_path)
    if fs.exists(destination):
        raise FileExistsError(f"{new_path} was created by another writer")
    if not fs.rename(source, destination):
        raise OSError(f"Could not rename {path} to {new_path}")


def move_if_present(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder if it still exists. Safe to retry."""
    fs, source = _locate(spark, path)
    _, destination = _locate(spark, new_path)
    if fs.exists(source):
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination) and fs.exists(source):
            raise OSError(f"Could not move {path} to {new_path}")


def own_name() -> str:
    """Generate a unique name that ``remove_if_owned`` recognizes as owned by this run."""
    return f"{_RUN_ID}-{uuid.uuid4().hex[-12:]}"


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder only if its name contains this run's ID. Return whether it does."""
    fs, hadoop_path = _locate(spark, path)
    if is_owned := _RUN_ID in hadoop_path.getName():
        fs.delete(hadoop_path, True)
    return is_owned


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is removed on application exit."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder only if ``create_temporary_folder`` created it in this run."""
    fs, hadoop_path = _locate(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
