WITH requests AS (
    SELECT *, if(regexp_full_match(load_month, '[0-9]{4}-(0[1-9]|1[0-2])'),
                 'yellow_tripdata_' || load_month || '.parquet', NULL) AS wanted
    FROM $load_requests
), counted AS (
    SELECT *, (SELECT count(*) FROM $trips_raw WHERE ends_with(source_file, wanted)) AS held
    FROM requests
)
SELECT request_id,
       load_month,
       CASE WHEN wanted IS NULL THEN 'refused'
            WHEN held > 0 AND force_reload IS NOT TRUE THEN 'skipped'
            WHEN wanted NOT IN (SELECT file_name FROM $landing_files) THEN 'unpublished'
            ELSE 'load' END AS status,
       if(wanted IS NULL, NULL, held) AS raw_rows
FROM counted
