-- uses: profile_store_merge, erasure_limits
SELECT profile_store_merge.*, coalesce(written_at <= erase_until, false) AS is_erased
FROM profile_store_merge LEFT JOIN erasure_limits
    ON subject_email = translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
