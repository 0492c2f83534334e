"""Column expressions for distances and directions on the sphere.

All functions take and return ``Column`` objects, so they compile into the
surrounding whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km.

    The haversine term is capped at 1 so that rounding near antipodal points
    cannot push ``asin`` out of its domain; a null input stays null.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2) - F.radians(lat1)
    dlmb = F.radians(lon2) - F.radians(lon1)
    d = F.pow(F.sin(dphi * 0.5), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb * 0.5), 2)
    d = F.when(d > 1.0, F.lit(1.0)).otherwise(d)
    return 2.0 * EARTH_RADIUS_KM * F.asin(F.sqrt(d))


def two_leg_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """East-west leg plus north-south leg, both measured from the first point.

    Because both legs start at the first point the measure is not symmetric.
    """
    return haversine_km(lat1, lon1, lat1, lon2) + haversine_km(lat1, lon1, lat2, lon1)


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing from the first to the second point, -180 to 180 degrees."""
    dlmb = F.radians(lon2 - lon1)
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    y = F.sin(dlmb) * F.cos(phi2)
    x = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlmb)
    return F.degrees(F.atan2(y, x))


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, exact halves to even.

    ``rint(x * 10^d) / 10^d`` in double precision: the binary value of the
    input decides what counts as a half. Spark's ``round`` rounds halves up
    and would disagree on about half of the exact ties.
    """
    scale = float(10**digits)
    return F.rint(col * scale) / scale
