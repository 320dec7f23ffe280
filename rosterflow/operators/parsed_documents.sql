-- uses: distinct_messages
WITH candidates AS (
    SELECT *, NULL AS wrapper, body AS doc FROM distinct_messages
    UNION ALL
    SELECT *, 'array', body -> '$[0]' FROM distinct_messages WHERE json_type(body) = 'ARRAY'
    UNION ALL
    SELECT *, 'results', body -> '$.results[0]' FROM distinct_messages WHERE json_type(body, '$.results') = 'ARRAY'
    UNION ALL
    SELECT *, 'string', TRY_CAST(body ->> '$' AS JSON) FROM distinct_messages WHERE json_type(body) = 'VARCHAR'
),
leaves AS (
    SELECT
        *,
        doc ->> '$.gender' AS gender,
        doc ->> '$.name.title' AS name_title,
        doc ->> '$.name.first' AS name_first,
        doc ->> '$.name.last' AS name_last,
        CASE WHEN json_type(doc, '$.location.street.number') LIKE '%INT'
            THEN TRY_CAST(doc ->> '$.location.street.number' AS INT)
        END AS location_street_number,
        doc ->> '$.location.street.name' AS location_street_name,
        doc ->> '$.location.city' AS location_city,
        doc ->> '$.location.state' AS location_state,
        doc ->> '$.location.country' AS location_country,
        if(json_type(doc, '$.location.postcode') LIKE '%INT', TRY_CAST(doc ->> '$.location.postcode' AS INT), NULL)
            AS location_postcode,
        doc ->> '$.location.coordinates.latitude' AS location_coordinates_latitude,
        doc ->> '$.location.coordinates.longitude' AS location_coordinates_longitude,
        doc ->> '$.location.timezone.offset' AS location_timezone_offset,
        doc ->> '$.location.timezone.description' AS location_timezone_description,
        doc ->> '$.email' AS email,
        doc ->> '$.login.uuid' AS login_uuid,
        doc ->> '$.login.username' AS login_username,
        doc ->> '$.login.password' AS login_password,
        doc ->> '$.login.salt' AS login_salt,
        doc ->> '$.login.md5' AS login_md5,
        doc ->> '$.login.sha1' AS login_sha1,
        doc ->> '$.login.sha256' AS login_sha256,
        doc ->> '$.dob.date' AS dob_date,
        if(json_type(doc, '$.dob.age') LIKE '%INT', TRY_CAST(doc ->> '$.dob.age' AS INT), NULL)
            AS dob_age,
        doc ->> '$.registered.date' AS registered_date,
        if(json_type(doc, '$.registered.age') LIKE '%INT', TRY_CAST(doc ->> '$.registered.age' AS INT), NULL)
            AS registered_age,
        doc ->> '$.phone' AS phone,
        doc ->> '$.cell' AS cell,
        doc ->> '$.id.name' AS id_name,
        doc ->> '$.id.value' AS id_value,
        doc ->> '$.picture.large' AS picture_large,
        doc ->> '$.picture.medium' AS picture_medium,
        doc ->> '$.picture.thumbnail' AS picture_thumbnail,
        doc ->> '$.nat' AS nat,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        [
            f FOR f IN ['cell', 'dob', 'email', 'gender', 'id', 'location', 'login', 'name', 'nat', 'phone', 'picture']
            IF coalesce(json_type(doc, '$.' || f), 'NULL') = 'NULL'
                OR (f IN ('dob', 'id', 'location', 'login', 'name', 'picture')
                    AND json_type(doc, '$.' || f) <> 'OBJECT')
        ] AS missing
    FROM candidates
)
SELECT
    *,
    len(missing) = 0 AS accepted,
    name_title || ' ' || name_first || ' ' || name_last AS full_name,
    dob_date AS birthdate,
    dob_age AS age,
    location_street_number || ' ' || location_street_name AS street,
    location_city AS city,
    location_state AS state,
    location_country AS country,
    location_postcode AS postcode,
    location_timezone_offset || ' ' || location_timezone_description AS timezone,
    string_split(email, '@')[-1] AS email_domain,
    translate(nullif(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS subject_email
FROM leaves
