SELECT source_file,
       nullif(count(*) FILTER (in_raw), 0) AS raw_rows,
       nullif(count(*) FILTER (NOT in_raw), 0) AS bronze_rows
FROM (
    SELECT source_file, true AS in_raw FROM $trips_raw
    UNION ALL SELECT source_file, false FROM $trips_snapshot
)
GROUP BY source_file
HAVING raw_rows IS DISTINCT FROM bronze_rows
