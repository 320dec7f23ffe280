-- uses: redacted_texts
SELECT log_file, line_no, had_record, replacements, redacted FROM redacted_texts WHERE log_file IS NOT NULL
