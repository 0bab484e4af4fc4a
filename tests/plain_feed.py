"""Pure-Python, row-by-row reference implementation of the Spark loaders' feed rules."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Container, Mapping
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from timepoint.schemas import WEEKDAYS, FeedFile

MIDNIGHT = datetime(2024, 1, 15)


def split(text: str) -> tuple[list[str] | None, list[list[str]]]:
    """Parse a CSV string into its header and data records."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    header, *records = [record for record in reader if record] or [None]
    return header, records


def record_to_dict(header: list[str], record: list[str]) -> dict[str, str | None]:
    """Map column names to a record's values, padding missing trailing fields with ``None``."""
    return dict(zip(header, record + [None] * len(header)))


def parse_valid_rows(
    feed_file: FeedFile, text: str, parent_keys: Mapping[str, Container[str]]
) -> list[tuple]:
    """Return the valid records as typed tuples.

    ``parent_keys`` maps each foreign key column to the ids it may reference.
    """
    header, records = split(text)
    defaults = {"route_type": "3", **dict.fromkeys(WEEKDAYS, "0")}
    rows = []
    for record in records:
        fields = defaults | record_to_dict(header, record)
        try:
            row = {
                name: _parse_field(name, fields.get(name, ""))
                for name in feed_file.columns
            }
        except (ValueError, OverflowError):
            continue
        if all(row[name] in ids for name, ids in parent_keys.items()):
            rows.append(tuple(row.values()))
    return rows


def deduplicate_by_key(rows: list[tuple]) -> dict[str, tuple]:
    """Return the first row for each key, using the first column as the key."""
    return {row[0]: row for row in reversed(rows)}


def _parse_field(name: str, text: str | None) -> object:
    if name in ("stop_lat", "stop_lon"):
        return _parse_coordinate(text.strip()) if text else None
    if text is None:
        raise ValueError("cut short")
    text = text.strip()
    if name == "route_type" or name in WEEKDAYS:
        if _parse_integer(text) not in range(-(2**31), 2**31):
            raise OverflowError(text)
        return int(text)
    if name == "arrival_time":
        hours, minutes, seconds = (
            _parse_integer(part.strip()) for part in text.split(":")[:3]
        )
        return MIDNIGHT + timedelta(seconds=3600 * hours + 60 * minutes + seconds)
    return text


def _parse_integer(text: str) -> int:
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(text)
    return int(text)


def _parse_coordinate(text: str) -> Decimal:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    if Decimal(text).copy_abs() >= Decimal("9999.9999995"):
        raise OverflowError(text)
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
