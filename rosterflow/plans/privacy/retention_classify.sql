-- uses: current_users
SELECT
    email,
    last_activity,
    (DATE '2024-01-01' - last_activity::DATE)::INT AS idle_days,
    if(last_activity < TIMESTAMP '2023-01-01', 'expire', 'keep') AS decision,
    if(decision = 'expire', row_number() OVER (ORDER BY last_activity, email), NULL) AS deletion_order
FROM (
    SELECT email, greatest(written_at, msg_ts) AS last_activity
    FROM stored_profiles LEFT JOIN current_users USING (email)
)
