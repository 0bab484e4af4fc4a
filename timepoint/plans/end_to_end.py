"""Run the end-to-end pipeline from a raw timetable release to published reports."""

from __future__ import annotations

import hashlib
from datetime import date
from typing import NamedTuple

from timepoint.execution import run_concurrently
from timepoint.plans.arrivals import ArrivalLoadResult, load_arrivals
from timepoint.plans.dimensions import LoadCounts, load_dimensions
from timepoint.plans.report_suite import publish_reports
from timepoint.plans.rollups import build_rollups
from timepoint.schemas import FEED_FILES
from timepoint.sources.feed import Release
from timepoint.sources.published import Batch
from timepoint.sources.store import Store


class ReleaseRunResult(NamedTuple):
    """Row counts for each pipeline stage."""

    dimensions: list[LoadCounts]
    arrivals: ArrivalLoadResult
    report_rows: dict[str, int]


def feed_to_reports(
    release: Release, service_date: date, seed: int, store: Store
) -> ReleaseRunResult:
    """Load the dimensions, build one day's arrivals, then write the rollups and reports.

    Each table records a batch ID derived from the feed, date and seed. A rerun skips tables
    already built from the same inputs; changing any input rebuilds them all.
    """
    inputs = repr((release.change_stamps(), service_date, seed))
    batch = Batch(f"release-{hashlib.sha256(inputs.encode()).hexdigest()}")
    release.require(*FEED_FILES)
    dimension_counts = load_dimensions(release, store, batch)
    arrival_result = load_arrivals(release, service_date, seed, store, batch=batch)
    _, report_row_counts = run_concurrently(
        store.spark,
        lambda: build_rollups(store.arrivals().read(), store, batch),
        lambda: publish_reports(store.path, store, batch),
    )
    return ReleaseRunResult(dimension_counts, arrival_result, report_row_counts)
