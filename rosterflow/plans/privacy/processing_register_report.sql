-- uses: field_completeness
WITH holdings AS (
    SELECT 'profile_messages' AS dataset, field_path, messages - null_count AS records_holding FROM field_completeness
    UNION ALL
    SELECT 'stored_profiles', *
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (written_at))) FROM stored_profiles) ON COLUMNS(*))
)
SELECT
    dataset,
    field_path,
    entry_id,
    data_class,
    purpose,
    safeguard,
    records_holding,
    CASE
        WHEN entry_id IS NULL THEN 'unregistered'
        WHEN records_holding IS NULL THEN 'unknown_field'
        WHEN purpose IS NULL THEN 'no_purpose'
        WHEN safeguard IS NULL THEN 'no_safeguard'
        ELSE 'ok'
    END AS finding
FROM processing_register FULL JOIN holdings USING (dataset, field_path)
