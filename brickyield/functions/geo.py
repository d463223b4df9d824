"""Positions and distances on a spherical Earth.

Spatial searches use Cartesian coordinates in metres from the Earth's centre. The straight-line
(chord) distance between two positions increases monotonically with their great-circle distance,
and a 3D grid needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    concat_ws,
    cos,
    expr,
    floor,
    format_string,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check whether latitude and longitude are both non-null and within range."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert valid coordinates to a Cartesian struct of ``x``, ``y`` and ``z``."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def get_grid_cell(position: str, cell_size: float) -> Column:
    """Return the integer coordinates of the grid cell that contains a position."""
    return struct(
        *(floor(col(position)[axis] / cell_size).alias(axis) for axis in AXES)
    )


def get_neighboring_cells(position: str, cell_size: float) -> Column:
    """Return the eight grid cells that cover all points within ``cell_size / 2`` of a position."""
    min_cell = [
        f"floor({position}.{axis} / {float(cell_size)!r}D - 0.5D)" for axis in AXES
    ]
    cells = [
        ", ".join(
            f"{low} + {step} AS {axis}"
            for low, step, axis in zip(min_cell, steps, AXES)
        )
        for steps in itertools.product((0, 1), repeat=len(AXES))
    ]
    return array(*(expr(f"struct({cell})") for cell in cells))


def bounding_box(position: str) -> Column:
    """Aggregate positions into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low, high = (
        struct(*(agg_fn(col(position)[axis]).alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def chord_distance(a: Column | str, b: Column | str) -> Column:
    """Return the Euclidean distance between two positions."""
    a, b = (col(point) if isinstance(point, str) else point for point in (a, b))
    x, y, z = (F.pow(a[axis] - b[axis], 2) for axis in AXES)
    return sqrt(x + y + z)


def min_box_distance(a: str, b: str) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _euclidean_norm(
        f"greatest({a}.low.{axis} - {b}.high.{axis}, {b}.low.{axis} - {a}.high.{axis}, 0)"
        for axis in AXES
    )


def point_to_box_distance_bounds(pos: str, box: str) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from a position to a bounding box."""
    deltas = [
        f"{box}.low.{axis} - {pos}.{axis}, {pos}.{axis} - {box}.high.{axis}"
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        f"greatest({axis_deltas}, 0)" for axis_deltas in deltas
    )
    max_distance = _euclidean_norm(f"least({axis_deltas})" for axis_deltas in deltas)
    return min_distance, max_distance


def _euclidean_norm(components: Iterable[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)


def format_dms(latitude: Column, longitude: Column) -> Column:
    """Coordinates as text, such as ``12 2m 36.2s S, 53 25m 21.6s W``; null if invalid."""

    def format_angle(angle: Column, positive: str, negative: str) -> Column:
        tenths = F.round(F.abs(angle) * 36_000).cast("long")
        degrees = floor(tenths / 36_000)
        minutes = floor(tenths % 36_000 / 600)
        hemisphere = when(angle < 0, negative).otherwise(positive)
        return format_string(
            "%d %dm %.1fs %s", degrees, minutes, tenths % 600 / 10, hemisphere
        )

    text = concat_ws(
        ", ", format_angle(latitude, "N", "S"), format_angle(longitude, "E", "W")
    )
    return when(has_valid_coordinates(latitude, longitude), text)
