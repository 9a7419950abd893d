SELECT * EXCLUDE (source_row_number, rejection_reason, duplicate_rank)
FROM $silver_audit
WHERE rejection_reason IS NULL AND duplicate_rank = 1
