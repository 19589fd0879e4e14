"""Distances on the globe and cells that bring near points together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def position_km(lat: Column, lon: Column) -> list[Column]:
    """A point given in degrees as three coordinates from the globe's centre, in km."""
    up, along = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS_KM for axis in (F.cos(up) * F.cos(along), F.cos(up) * F.sin(along), F.sin(up))]


def cell(lat: Column, lon: Column, size_km: float) -> list[Column]:
    """The cube of edge ``size_km`` that holds a point, as three numbers.  Points
    at most that far apart lie in the same or in adjoining cubes, also across
    the date line and at the poles."""
    return [F.floor(axis / size_km).cast("int") for axis in position_km(lat, lon)]


def steps_between(low: Column, high: Column, size: Column | float) -> Column:
    """The numbers of all steps of length ``size`` that a stretch touches."""
    return F.sequence(F.floor(low / size), F.floor(high / size))


def degree_cell(degrees: Column, size: int) -> Column:
    """The largest multiple of ``size`` degrees that is not above ``degrees``."""
    return (F.floor(degrees / size) * size).cast("int")
