-- uses: accepted_messages
SELECT nat, count(*) AS user_count FROM accepted_messages GROUP BY nat
