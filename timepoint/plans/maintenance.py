"""Run store maintenance: append arrivals, refresh rollups and compact cold partitions."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from timepoint.execution import scratch_scope
from timepoint.operators.quality import END_OFFSET_HOURS, LOOKBACK_HOURS
from timepoint.plans.compaction import compact_arrivals
from timepoint.plans.history import append_unstored
from timepoint.plans.rollups import ROLLUP_KEYS, refresh_all
from timepoint.sources import files
from timepoint.sources.staging import get_backup_folder
from timepoint.sources.store import Store

log = logging.getLogger(__name__)


class MaintenanceResult(NamedTuple):
    """The compacted days, the history size before and after compaction, and the backup size."""

    compacted_days: list[str]
    bytes_before: int
    bytes_after: int
    replaced_bytes: int


def maintain_store(
    arrivals: DataFrame, store: Store, as_of: datetime, older_than_days: int = 7
) -> MaintenanceResult:
    """Append new ``arrivals`` to the history, refresh the rollups and compact cold partitions.

    The refresh covers the lookback window before ``as_of``, or all earlier hours if any rollup is
    missing. Each step derives its remaining work from the store, so the run is idempotent.
    """
    history = store.arrivals()
    with scratch_scope(store.spark):
        append_unstored(arrivals, history)
        rollups_exist = all(store.rollup(name).exists() for name in ROLLUP_KEYS)
        start = as_of - timedelta(hours=LOOKBACK_HOURS) if rollups_exist else None
        refresh_all(
            history.read(), store, start, as_of - timedelta(hours=END_OFFSET_HOURS)
        )
        bytes_before = files.size_in_bytes(store.spark, history.path)
        compacted_days = compact_arrivals(history, as_of, older_than_days)
    result = MaintenanceResult(
        sorted(compacted_days),
        bytes_before,
        files.size_in_bytes(store.spark, history.path),
        files.size_in_bytes(store.spark, get_backup_folder(history.path)),
    )
    log.info("Maintained %s: %s", store.path, result)
    return result
