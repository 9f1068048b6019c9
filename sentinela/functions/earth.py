"""Distances and cells on the globe, a sphere of radius 6371 km."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points in degrees, by the haversine formula."""
    half = lambda x: F.pow(F.sin(F.radians(x) / 2), 2)
    a = half(other_lat - lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(other_lon - lon)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def chord_km(arc_km: float) -> float:
    """Straight-line distance of two points that lie ``arc_km`` apart on the surface."""
    return 2 * EARTH_KM * math.sin(min(arc_km / (2 * EARTH_KM), math.pi / 2))


def cube(lat: Column, lon: Column, side_km: float) -> Column:
    """The cube of edge ``side_km`` that holds a point, as a struct (x, y, z).

    Cubes in space have neighbors everywhere, where cells of degrees shrink toward
    the poles and end at the date line.
    """
    phi, theta = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    return F.struct(*(F.floor(v * (EARTH_KM / side_km)).cast("int").alias(k) for k, v in axes.items()))
