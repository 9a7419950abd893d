SELECT * EXCLUDE (seconds, broken),
       broken[1] AS rejection_reason,
       CAST(row_number() OVER copies AS INT) AS duplicate_rank
FROM $tested_trips
WINDOW copies AS (PARTITION BY trip_id ORDER BY loaded_at DESC, source_row_number, source_file DESC)
