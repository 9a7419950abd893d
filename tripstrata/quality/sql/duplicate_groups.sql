SELECT source_file,
       source_row_number,
       rejection_reason,
       count(*) OVER trip AS copies,
       count(DISTINCT source_file) OVER trip AS files,
       rejection_reason IS NOT NULL AND bool_or(rejection_reason IS NULL) OVER trip AS is_lost
FROM $silver_audit
WINDOW trip AS (PARTITION BY trip_id)
QUALIFY duplicate_rank = 1 AND copies > 1
