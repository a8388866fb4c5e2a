"""DuckDB SQL equivalent of the request validation in ``scoring``.

DuckDB's JSON parser accepts NaN, trailing commas and duplicate keys, so results match only for bodies without them.
"""

from leadtime.plans.ingestion_sql import finite

_NUMBER = r"'-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'"

DECODED = rf"""
bodies AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
    FROM delivery_requests
),
texts AS (
    SELECT *, object ->> 'seller_zip_code_prefix' AS zip_text, object ->> 'customer_lat' AS lat_text,
           object ->> 'customer_lng' AS lng_text, json_type(object, 'seller_zip_code_prefix') AS zip_type
    FROM bodies
),
numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(zip_text, '\d+')
                     OR (zip_type <> 'VARCHAR' AND try_cast(zip_text AS DOUBLE) % 1 = 0)
                THEN try_cast(zip_text AS BIGINT) END AS zip,
           CASE WHEN regexp_full_match(lat_text, {_NUMBER}) THEN {finite("try_cast(lat_text AS DOUBLE)")} END AS lat,
           CASE WHEN regexp_full_match(lng_text, {_NUMBER}) THEN {finite("try_cast(lng_text AS DOUBLE)")} END AS lng
    FROM texts
),
verdicts AS (
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
                   WHEN zip_text IS NULL OR lat_text IS NULL OR lng_text IS NULL THEN 'missing_field'
                   WHEN zip IS NULL OR lat IS NULL OR lng IS NULL THEN 'bad_value' END AS error
    FROM numbers
),
decoded AS (
    SELECT request_id, received_at, if(error IS NULL, zip, NULL) AS seller_zip_code_prefix,
           if(error IS NULL, lat, NULL) AS customer_lat, if(error IS NULL, lng, NULL) AS customer_lng, error
    FROM verdicts
)"""

DECODE_REQUESTS = f"WITH {DECODED} SELECT * EXCLUDE (received_at) FROM decoded"
