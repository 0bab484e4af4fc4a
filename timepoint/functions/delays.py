"""Delay thresholds, severity labels and the assumed delay distribution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

# An arrival is on time up to ON_TIME_SECS, delayed above DELAYED_SECS, and neither in between.
ON_TIME_SECS = 60
DELAYED_SECS = 300

# Severity labels with their inclusive upper bounds in seconds. Longer delays get WORST_SEVERITY.
SEVERITY_LIMITS = (
    ("Early", -1),
    ("On time", 60),
    ("Minor delay", 300),
    ("Moderate delay", 900),
    ("Significant delay", 1800),
)
WORST_SEVERITY = "Severe delay"


class DelayBand(NamedTuple):
    """A percentage of all arrivals with delays uniformly distributed over an inclusive range."""

    share_pct: int
    low_secs: int
    high_secs: int


# The delay distribution assumed for a timetable with no observed arrivals.
DELAY_BANDS = (
    DelayBand(15, -120, 0),
    DelayBand(45, 0, 180),
    DelayBand(25, 180, 600),
    DelayBand(10, 600, 1800),
    DelayBand(5, 1800, 3600),
)


def is_delayed(delay: str = "delay_seconds") -> Column:
    """Return whether the delay exceeds five minutes, or null if the delay is null."""
    return expr(f"{delay} > {DELAYED_SECS}")


def severity_sql(delay: str) -> str:
    """Build the SQL for the severity label. A null delay falls through to ``WORST_SEVERITY``."""
    when_clauses = " ".join(
        f"WHEN {delay} <= {limit} THEN '{label}'" for label, limit in SEVERITY_LIMITS
    )
    return f"CASE {when_clauses} ELSE '{WORST_SEVERITY}' END"


def severity(delay: str = "delay_seconds") -> Column:
    """Return the severity label for a delay."""
    return expr(severity_sql(delay))


def modelled_delay(
    seed: int, key_columns: Sequence[str], bands: Sequence[DelayBand] = DELAY_BANDS
) -> Column:
    """Sample a deterministic delay from ``bands`` for the row identified by ``key_columns``.

    The sample is derived from a hash of the seed and the key. Unlike ``rand``, it does not depend
    on partitioning, so a retried task or a repeated load produces the same value.
    """
    if sum(band.share_pct for band in bands) != 100:
        raise ValueError("The shares of the delay bands must add up to 100")
    hash_args = ", ".join([f"{int(seed)}L", *key_columns])
    band_hash = f"xxhash64('band', {hash_args})"
    offset_hash = f"xxhash64('offset', {hash_args})"
    when_clauses = " ".join(
        f"WHEN pmod({band_hash}, 100) < {cumulative_pct} "
        f"THEN {band.low_secs} + pmod({offset_hash}, {band.high_secs - band.low_secs + 1})"
        for band, cumulative_pct in zip(
            bands, accumulate(band.share_pct for band in bands)
        )
    )
    return expr(f"INT(CASE {when_clauses} END)")
