"""DuckDB SQL equivalents of the ``geography`` queries."""

from leadtime.plans.ingestion_sql import finite


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lng_term = f"pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    return f"2 * 6371 * asin(sqrt(least(1, abs({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lng_term}))))"


ZIP_CENTROIDS = f"""
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS point_count,
       avg({finite("geolocation_lat")}) AS lat, avg({finite("geolocation_lng")}) AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY 1
"""

ZIP_FIRST_LOCATION = """
SELECT * FROM geolocation
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_row) = 1
"""

ZIP_LOCATION_GAP = f"""
WITH centred AS (
    SELECT *, avg(geolocation_lat) OVER zip AS lat, avg(geolocation_lng) OVER zip AS lng
    FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
    WINDOW zip AS (PARTITION BY geolocation_zip_code_prefix)
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS point_count,
       round(arg_min(gap, geolocation_row), 3) AS first_gap_km, round(max(gap), 3) AS max_gap_km
FROM (SELECT *, {distance_km("lat", "lng", "geolocation_lat", "geolocation_lng")} AS gap FROM centred)
GROUP BY 1
"""

CITY_NAME_VARIANTS = r"""
WITH keyed AS (
    SELECT *, trim(regexp_replace(strip_accents(lower(geolocation_city)), '[\s\v]+', ' ', 'g'), ' ') AS city_key,
           count(*) OVER (PARTITION BY geolocation_state, geolocation_city) AS uses
    FROM geolocation
)
SELECT geolocation_state, city_key, count(*) AS point_count,
       count(DISTINCT geolocation_zip_code_prefix) AS zip_count, count(DISTINCT geolocation_city) AS spelling_count,
       first(geolocation_city ORDER BY uses DESC, geolocation_city) AS common_spelling
FROM keyed
WHERE city_key <> ''
GROUP BY 1, 2
"""
