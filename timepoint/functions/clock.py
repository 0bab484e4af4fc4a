"""UTC date and time helpers.

Timetable wall-clock times are stored as if they were UTC. These expressions operate on epoch
seconds, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, from_utc_timestamp, lit

HOUR_SECS = 3600
DAY_SECS = 24 * HOUR_SECS
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: str, width_secs: int = HOUR_SECS) -> Column:
    """Return the start of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    seconds = f"unix_seconds({timestamp})"
    return expr(f"timestamp_seconds({seconds} - pmod({seconds}, {width_secs}))")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return expr(
        f"date_from_unix_date(INT(FLOOR(unix_seconds({timestamp}) / {DAY_SECS})))"
    )


def hour_of_day(timestamp: str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return expr(f"INT(pmod(unix_seconds({timestamp}), {DAY_SECS}) DIV {HOUR_SECS})")


def to_local_time(timestamp: str, time_zone: Column) -> Column:
    """Convert ``timestamp`` to wall-clock time in ``time_zone``, represented as if it were UTC."""
    return from_utc_timestamp(timestamp, time_zone)


def time_zone_names(spark: SparkSession) -> list[str]:
    """Return UTC and the IANA Area/Location time zone names that Spark supports."""
    java = spark._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return [
        "UTC",
        *sorted(name for name in names if "/" in name and "SystemV" not in name),
    ]


def require_time_zone(spark: SparkSession, name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not in ``time_zone_names``."""
    if name != "UTC" and name not in time_zone_names(spark):
        raise ValueError(
            f"{name!r} is not the IANA name of a time zone, such as Europe/Berlin"
        )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return expr(
        f"({micros} - pmod({micros}, {MICROS_PER_SECOND})) DIV {MICROS_PER_SECOND}"
    )


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_hour(moment: datetime) -> datetime:
    """Round ``moment`` down to a whole UTC hour."""
    return utc(moment).replace(minute=0, second=0, microsecond=0)


def ceil_hour(moment: datetime) -> datetime:
    """Round ``moment`` up to a whole UTC hour."""
    return floor_hour(utc(moment) + timedelta(hours=1, microseconds=-1))


def in_time_range(
    timestamp: str, start: datetime | None, end: datetime | None
) -> Column:
    """Build the predicate ``start <= timestamp < end``. ``None`` leaves that side unbounded."""
    predicate = lit(True)
    if start is not None:
        predicate &= col(timestamp) >= lit(utc(start))
    if end is not None:
        predicate &= col(timestamp) < lit(utc(end))
    return predicate
