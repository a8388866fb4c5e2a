"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, greatest, lit, radians, sin, sqrt

from leadtime.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Compute the haversine distance in km between two points given in degrees; null if any coordinate is null."""
    lat1, lng1, lat2, lng2 = (radians(degrees) for degrees in (lat1, lng1, lat2, lng2))
    sin_half_dlat = sin((lat2 - lat1) / 2)
    sin_half_dlng = sin((lng2 - lng1) / 2)
    haversine = F.abs(
        sin_half_dlat * sin_half_dlat
        + cos(lat1) * cos(lat2) * sin_half_dlng * sin_half_dlng
    )
    # Rounding can push the value just above 1 for antipodal points. Clamp by dividing, as least() would ignore nulls.
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine / greatest(haversine, lit(1.0))))
