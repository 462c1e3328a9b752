"""Geospatial functions. A point is a struct of ``lat`` and ``lng`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def _to_radians(point: ColumnOrName) -> tuple[Column, Column]:
    point = as_column(point)
    return F.radians(point["lat"]), F.radians(point["lng"])


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the haversine great-circle distance in km, or null if either point is null."""
    (lat_a, lng_a), (lat_b, lng_b) = _to_radians(start), _to_radians(end)
    sin_dlat = F.sin((lat_b - lat_a) / 2)
    sin_dlng = F.sin((lng_b - lng_a) / 2)
    half_chord = F.sqrt(
        sin_dlat * sin_dlat + F.cos(lat_a) * F.cos(lat_b) * sin_dlng * sin_dlng
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def grid_cell(point: ColumnOrName, cell_size_km: float) -> dict[str, Column]:
    """Return the ``x``, ``y`` and ``z`` cell indices of a point in an Earth-centred 3D grid.

    Points within ``cell_size_km`` of each other fall in the same or adjacent cells. Unlike a
    latitude/longitude grid, this needs no special handling for the poles or the antimeridian.
    """
    lat, lng = _to_radians(point)
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return {
        axis: F.floor(coord * (EARTH_RADIUS_KM / cell_size_km))
        for axis, coord in axes.items()
    }
