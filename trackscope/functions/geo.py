"""Great-circle distance as a native Spark expression.

The haversine formula runs inside whole-stage code generation; there is no
Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by default; 6373.0 is the common
# alternative and is accepted through the ``radius_km`` parameters.
EARTH_RADIUS_KM = 6371.0

# International foot in metres (altitudes arrive in feet).
FEET_TO_METRES = 0.3048


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``a`` is clamped to 1 so that rounding on near-antipodal points can never
    produce NaN.  Null inputs give null (callers drop null coordinates first,
    because the clamp would otherwise turn a null into half the globe).
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = (phi2 - phi1) / 2.0
    half_dlam = (F.radians(lon2) - F.radians(lon1)) / 2.0
    s_phi = F.sin(half_dphi)
    s_lam = F.sin(half_dlam)
    a = F.least(F.lit(1.0), s_phi * s_phi + F.cos(phi1) * F.cos(phi2) * (s_lam * s_lam))
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
