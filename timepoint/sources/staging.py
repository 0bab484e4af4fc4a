"""Crash-safe commit protocol that replaces a folder's files without losing or duplicating data.

::

    bus_arrivals/                     live files only
    _bus_arrivals.work/staged-.../    an in-progress write
    _bus_arrivals.work/replaced/      backups of replaced files from earlier runs

Spark's overwrite mode deletes before it writes, so a job that fails midway loses data. Here, new
files are staged next to the folder, a manifest lists the files to add and remove, and only then
are they moved. If a job fails before writing the manifest, nothing changes. If it fails afterwards,
the next reader or writer of the folder completes the pending moves.

Replaced files are deleted only if this run wrote them. Others are backed up for the folder's owner.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from posixpath import basename, dirname, join

from pyspark.sql import SparkSession

from timepoint.sources import files


@dataclass
class StagedChange:
    """Files staged for ``folder``, each mapped to its destination path."""

    spark: SparkSession
    folder: str
    name: str = field(default_factory=files.own_name)
    incoming: dict[str, str] = field(default_factory=dict)

    @property
    def staged(self) -> str:
        """Path of the staging folder."""
        return f"{_get_work_folder(self.folder)}/staged-{self.name}"

    @property
    def note(self) -> str:
        """Path of the manifest. The change is committed once this file exists."""
        return f"{self.folder}/_moves.{self.name}.json"

    def add_marker(self, prefix: str, text: str = "") -> None:
        """Stage a marker file, appending the change's name to ``prefix`` to keep it unique."""
        path = f"{prefix}.{self.name}"
        files.write_text(self.spark, f"{self.staged}/{path}", text)
        self.incoming[path] = path

    def commit(self, replaced_files: set[str]) -> None:
        """Write the manifest, then swap ``replaced_files`` for the staged files."""
        manifest = {"out": sorted(replaced_files), "in": self.incoming}
        files.create_text(self.spark, self.note, json.dumps(manifest))
        apply_pending_changes(self.spark, self.folder)


@contextmanager
def changing(spark: SparkSession, folder: str) -> Iterator[StagedChange]:
    """Yield a new staged change, discarding its files on exit unless it was committed."""
    change = StagedChange(spark, folder)
    try:
        yield change
    finally:
        if not files.exists(spark, change.note):
            files.remove_if_owned(spark, change.staged)


def apply_pending_changes(spark: SparkSession, folder: str) -> None:
    """Apply the moves listed in the folder's pending manifests. This is idempotent."""

    def remove_or_back_up(path: str, backup_path: str) -> None:
        if not files.remove_if_owned(spark, path):
            files.move_if_present(
                spark, path, f"{get_backup_folder(folder)}/{backup_path}"
            )

    for manifest_name in files.glob(spark, folder, "_moves.*.json"):
        change = StagedChange(spark, folder, manifest_name.split(".")[1])
        manifest = json.loads(files.read_text(spark, change.note))
        for path in manifest["out"]:
            remove_or_back_up(f"{folder}/{path}", path)
        for path, new_path in manifest["in"].items():
            files.move_if_present(
                spark, f"{change.staged}/{path}", f"{folder}/{new_path}"
            )
        for subfolder in {*map(dirname, manifest["out"])} - {
            "",
            *map(dirname, manifest["in"].values()),
        }:
            if not files.glob(spark, f"{folder}/{subfolder}", "*"):
                remove_or_back_up(
                    f"{folder}/{subfolder}", f"{subfolder}/_emptied.{change.name}"
                )
        remove_or_back_up(change.note, manifest_name)
        remove_or_back_up(change.staged, f"_staged.{change.name}")


def get_backup_folder(folder: str) -> str:
    """Return the folder that keeps replaced files from earlier runs under their relative paths."""
    return f"{_get_work_folder(folder)}/replaced"


def _get_work_folder(folder: str) -> str:
    folder = folder.rstrip("/")
    return join(dirname(folder), f"_{basename(folder)}.work")
