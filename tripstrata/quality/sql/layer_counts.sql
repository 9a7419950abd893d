SELECT 'trips_raw' AS table_name, count(*) AS row_count,
       count(DISTINCT source_file) AS distinct_files, CAST(NULL AS BIGINT) AS distinct_trips
FROM $trips_raw
UNION ALL
SELECT 'bronze_trips', count(*), count(DISTINCT _source_file), NULL FROM $bronze_trips
UNION ALL
SELECT 'silver_audit', count(*), count(DISTINCT source_file), count(DISTINCT trip_id) FROM $silver_audit
UNION ALL
SELECT 'silver_trips', count(*), count(DISTINCT source_file), count(DISTINCT trip_id) FROM $silver_trips
UNION ALL
SELECT 'fact_trips', count(*), NULL, count(DISTINCT trip_key) FROM $fact_trips
