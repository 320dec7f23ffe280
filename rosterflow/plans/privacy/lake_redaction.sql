-- uses: redacted_texts
SELECT dataset, record_id, turn, redacted, replacements FROM redacted_texts WHERE dataset IS NOT NULL
