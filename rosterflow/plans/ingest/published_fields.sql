SELECT
    fetch_id,
    'user_profiles' AS topic,
    'user' AS msg_key,
    profile IS NULL AS is_null_body,
    profile.email,
    profile.nat,
    profile.name.last AS last_name,
    profile.location.street.name AS street_name,
    profile.dob.age
FROM fetched_users
