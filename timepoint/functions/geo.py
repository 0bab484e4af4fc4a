"""Geospatial helpers for stop coordinates, using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, radians, sin, when

EARTH_RADIUS_M = 6_371_000
_Z_ORDER_BITS = 18


def has_valid_coordinates() -> Column:
    """Return whether a stop's coordinates are in range and not the (0, 0) placeholder."""
    return expr(
        "abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat != 0 OR stop_lon != 0)"
    )


def cartesian_position() -> dict[str, Column]:
    """Return a stop's Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat = radians("stop_lat")
    lon = radians("stop_lon")
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))


def z_order_index() -> Column:
    """Return a stop's Z-order (Morton) index. Nearby stops usually have similar values."""
    max_cell_index = 2**_Z_ORDER_BITS - 1
    lat_cell = f"BIGINT((DOUBLE(stop_lat) + 180) / 360 * {max_cell_index})"
    lon_cell = f"BIGINT((DOUBLE(stop_lon) + 180) / 360 * {max_cell_index})"
    # Parsing a number's binary digits as base 4 moves them to every second bit for interleaving.
    spread_bits = "BIGINT(conv(bin({}), 4, 10))".format
    return when(
        has_valid_coordinates(),
        expr(f"2 * {spread_bits(lat_cell)} + {spread_bits(lon_cell)}"),
    )
