-- uses: accepted_messages
WITH newcomers AS (
    SELECT email, min(msg_ts)::DATE AS first_date
    FROM accepted_messages ANTI JOIN stored_profiles USING (email)
    GROUP BY email
),
days AS (
    SELECT
        msg_ts::DATE AS msg_date,
        count(*) AS messages,
        count(DISTINCT email) AS active_users,
        count(DISTINCT email) FILTER (first_date = msg_ts::DATE) AS new_users
    FROM accepted_messages LEFT JOIN newcomers USING (email)
    GROUP BY ALL
)
SELECT
    *,
    active_users - new_users AS returning_users,
    (sum(new_users) OVER (ORDER BY msg_date))::BIGINT AS total_new_users
FROM days
