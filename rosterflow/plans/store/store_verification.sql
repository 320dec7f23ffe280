-- uses: current_users
WITH compared AS (
    SELECT
        email,
        written_at,
        msg_ts,
        concat_ws(
            ',',
            if(s.age IS DISTINCT FROM u.age, 'age', NULL),
            if(s.birthdate IS DISTINCT FROM u.birthdate, 'birthdate', NULL),
            if(s.city IS DISTINCT FROM u.city, 'city', NULL),
            if(s.country IS DISTINCT FROM u.country, 'country', NULL),
            if(s.full_name IS DISTINCT FROM u.full_name, 'full_name', NULL),
            if(s.gender IS DISTINCT FROM u.gender, 'gender', NULL),
            if(s.nat IS DISTINCT FROM u.nat, 'nat', NULL),
            if(s.postcode IS DISTINCT FROM u.postcode, 'postcode', NULL),
            if(s.state IS DISTINCT FROM u.state, 'state', NULL),
            if(s.street IS DISTINCT FROM u.street, 'street', NULL),
            if(s.timezone IS DISTINCT FROM u.timezone, 'timezone', NULL)
        ) AS differing
    FROM stored_profiles s FULL JOIN current_users u USING (email)
)
SELECT
    email,
    CASE
        WHEN written_at IS NULL THEN 'missing'
        WHEN msg_ts IS NULL THEN 'store_only'
        WHEN differing = '' THEN 'equal'
        WHEN written_at > msg_ts THEN 'store_newer'
        ELSE 'stale'
    END AS status,
    if(written_at IS NULL OR msg_ts IS NULL, NULL, differing) AS differing_columns
FROM compared
