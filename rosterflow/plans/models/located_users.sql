-- uses: current_users
SELECT
    email,
    TRY_CAST(location_coordinates_latitude AS DOUBLE) AS latitude,
    TRY_CAST(location_coordinates_longitude AS DOUBLE) AS longitude
FROM current_users
WHERE regexp_full_match(location_coordinates_latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(latitude) <= 90
    AND regexp_full_match(location_coordinates_longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(longitude) <= 180
