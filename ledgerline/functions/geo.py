"""Geographic Column functions on points given in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EARTH_RADIUS_MILES = 3958.0


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cosine_between(sin1: Column, cos1: Column, lon1: Column, sin2: Column, cos2: Column, lon2: Column) -> Column:
    """Cosine of the angle between two points, from the sine and cosine of their latitudes and their longitudes in radians."""
    return sin1 * sin2 + cos1 * cos2 * F.cos(lon2 - lon1)


def miles_of_cosine(cosine: Column, places: int = 3) -> Column:
    """The great-circle distance that belongs to the cosine of an angle, rounded to ``places``."""
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))
    return F.when(cosine.isNotNull(), F.round(F.lit(EARTH_RADIUS_MILES) * F.acos(clamped), places))


def great_circle_miles(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName,
                       places: int = 3) -> Column:
    """Spherical law of cosines on a 3958-mile sphere, rounded to ``places``.

    The cosine is clamped to [-1, 1] so identical points give 0, not NaN.
    A NULL coordinate gives NULL (``greatest``/``least`` alone would skip it).
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    return miles_of_cosine(cosine_between(F.sin(p1), F.cos(p1), F.radians(_c(lon1)), F.sin(p2), F.cos(p2), F.radians(_c(lon2))), places)


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    p, lam = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def chord_for_miles(miles: float) -> float:
    """Straight-line distance on the unit sphere between points ``miles`` apart."""
    angle = min(miles / EARTH_RADIUS_MILES, math.pi)
    return 2.0 * math.sin(angle / 2.0)
