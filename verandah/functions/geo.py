"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def position(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, keyed by `AXES`.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    coordinates = (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    )
    return dict(zip(AXES, coordinates))


def great_circle_distance(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the great-circle distance in metres from the Cartesian offsets between two points."""
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))
