SELECT source_file,
       if(rows_to_delete = 0, 'new', 'reloaded') AS reason,
       * EXCLUDE (source_file)
FROM (
    SELECT source_file,
           max(loaded_at) FILTER (in_source) AS source_loaded_at,
           max(loaded_at) FILTER (NOT in_source) AS target_loaded_at,
           count(*) FILTER (in_source) AS rows_to_insert,
           count(*) FILTER (NOT in_source) AS rows_to_delete
    FROM (
        SELECT source_file, loaded_at, true AS in_source FROM $trips_raw
        UNION ALL SELECT source_file, loaded_at, false FROM $trips_snapshot
    )
    GROUP BY source_file
)
WHERE rows_to_delete = 0 OR source_loaded_at > target_loaded_at
