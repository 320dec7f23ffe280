-- uses: accepted_messages, birth_dates
WITH profiles AS (
    SELECT 'incoming' AS dataset, email, nat, age, birthdate FROM accepted_messages
    UNION ALL
    SELECT 'stored', email, nat, age, birthdate FROM stored_profiles
)
SELECT
    dataset,
    rule_name,
    count(email) AS rows_checked,
    count(*) FILTER (
        CASE rule_name
            WHEN 'blank_key' THEN trim(email, ' ') = ''
            WHEN 'email_form' THEN NOT regexp_full_match(email, '[^@]+@[^@]+')
            WHEN 'nat_length' THEN length(nat) <> 2
            WHEN 'negative_age' THEN age < 0
            ELSE birthdate IS NOT NULL AND birth_date IS NULL
        END
    ) AS violations
FROM unnest(['incoming', 'stored']) datasets(dataset)
CROSS JOIN unnest(['blank_key', 'email_form', 'nat_length', 'negative_age', 'birthdate_form']) rules(rule_name)
LEFT JOIN profiles USING (dataset)
LEFT JOIN birth_dates USING (birthdate)
GROUP BY ALL
