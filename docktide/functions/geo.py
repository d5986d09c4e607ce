"""Geospatial expressions on coordinates in degrees, and a spatial grid index for proximity joins.

Grid cells are cubes in 3D Cartesian space, so the poles and the antimeridian need no special handling.
Chord distance never exceeds great-circle distance, so the grid never misses a nearby pair.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: str, lon: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), which feeds use for an unknown position."""
    return F.expr(
        f"{lat} between -90 and 90 and {lon} between -180 and 180 and not ({lat} = 0 and {lon} = 0)"
    )


def distance_m(lat: str, lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({to_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {lon}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D)))")


def _cartesian_sql(lat: str, lon: str, cell_size_m: float) -> list[str]:
    """Return SQL expressions for the Cartesian x, y and z coordinates, in units of ``cell_size_m``."""
    scale = f"double({EARTH_RADIUS_M / cell_size_m})"
    return [
        f"{scale} * cos(radians({lat})) * cos(radians({lon}))",
        f"{scale} * cos(radians({lat})) * sin(radians({lon}))",
        f"{scale} * sin(radians({lat}))",
    ]


def to_cartesian(lat: str, lon: str) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates, in metres."""
    return [F.expr(axis) for axis in _cartesian_sql(lat, lon, 1.0)]


def cell_margin_m(lat: str, lon: str, cell_size_m: float, offset: float) -> Column:
    """Return the distance in metres from a position to the nearest face of its ``grid_cell``."""
    center_distances = (
        F.expr(f"abs(pmod({axis} + {offset}D, 1) - 0.5D)")
        for axis in _cartesian_sql(lat, lon, cell_size_m)
    )
    return (0.5 - F.greatest(*center_distances)) * cell_size_m


def grid_cell(lat: str, lon: str, cell_size_m: float, offset: float = 0.0) -> Column:
    """Return the cell containing a position, in a grid shifted by ``offset`` cells along each axis."""
    x, y, z = (f"{axis} + {offset}D" for axis in _cartesian_sql(lat, lon, cell_size_m))
    return F.expr(f"named_struct('x', floor({x}), 'y', floor({y}), 'z', floor({z}))")


def neighbor_cells(lat: str, lon: str, cell_size_m: float) -> Column:
    """Return the eight cells that cover all points within half of ``cell_size_m`` of a position."""
    x, y, z = (
        f"floor({axis} - 0.5D)" for axis in _cartesian_sql(lat, lon, cell_size_m)
    )
    offsets = ((dx, dy, dz) for dx in (0, 1) for dy in (0, 1) for dz in (0, 1))
    cells = (
        f"named_struct('x', {x} + {dx}, 'y', {y} + {dy}, 'z', {z} + {dz})"
        for dx, dy, dz in offsets
    )
    return F.expr(f"array({', '.join(cells)})")
