-- Every violation that the inputs can cause. Cleaning itself rules out the others, such as a
-- repeated trip id or a code off its list.
WITH bronze AS $bronze_trips, audit AS $silver_audit, trips AS (
    SELECT f.*, source_file, source_row_number
    FROM $fact_trips f JOIN audit ON trip_id = trip_key AND duplicate_rank = 1
), foreign_keys AS (
    FROM trips UNPIVOT INCLUDE NULLS (key FOR foreign_key IN (
        pickup_date_key, pickup_time_key, dropoff_date_key, dropoff_time_key, pickup_location_id,
        dropoff_location_id, vendor_id, rate_code_id, payment_type_id))
), trip_offences (trip_key, table_name, column_name, check_kind, bad_value) AS (
    SELECT trip_key, 'silver_trips', unnest([
        if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
        if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
        if(trip_distance_miles IS NULL, 'trip_distance_miles', NULL),
        if(total_amount IS NULL, 'total_amount', NULL),
        if(source_period IS NULL, 'source_period', NULL)]), 'not_null', NULL FROM trips
    UNION ALL SELECT trip_key, 'fact_trips', unnest([
        if(trip_duration_minutes IS NULL, 'trip_duration_minutes', NULL),
        if(trip_distance_miles IS NULL, 'trip_distance_miles', NULL),
        if(total_amount IS NULL, 'total_amount', NULL)]), 'not_null', NULL FROM trips
    UNION ALL SELECT trip_key, 'fact_trips', foreign_key,
                     if(f.key IS NULL, 'not_null', 'relationships'), CAST(f.key AS VARCHAR)
    FROM foreign_keys f ANTI JOIN $dimension_keys known USING (foreign_key, key)
    UNION ALL SELECT trip_key, 'fact_trips', '*', 'business_rules', NULL FROM trips
    WHERE false IN (trip_duration_minutes BETWEEN 0.01 AND 1440, total_amount BETWEEN 0 AND 1000,
                    trip_distance_miles <= 500, passenger_count BETWEEN 1 AND 6)
), file_counts AS (
    SELECT source_file, any_value(found) AS found_rows, any_value(expected) AS expected_rows
    FROM (SELECT source_file, count(*) AS expected FROM $trips_raw GROUP BY ALL
          UNION ALL BY NAME
          SELECT _source_file AS source_file, count(*) AS found FROM bronze GROUP BY ALL)
    GROUP BY source_file
)
SELECT table_name, column_name, check_kind, source_file, source_row_number, trip_key, pickup_datetime,
       dropoff_datetime, passenger_count, trip_distance_miles, total_amount,
       if(table_name = 'fact_trips', trip_duration_minutes, NULL) AS trip_duration_minutes, bad_value
FROM trip_offences JOIN trips USING (trip_key) WHERE column_name IS NOT NULL
UNION ALL BY NAME
SELECT 'bronze_trips' AS table_name, '*' AS column_name, 'reconcile' AS check_kind, *
FROM file_counts WHERE found_rows IS DISTINCT FROM expected_rows
UNION ALL BY NAME
SELECT 'bronze_trips' AS table_name, '_source_period' AS column_name, 'not_null' AS check_kind,
       _source_file AS source_file, _source_row_number AS source_row_number
FROM bronze WHERE _source_period IS NULL
UNION ALL BY NAME
SELECT 'dim_zone' AS table_name, 'borough' AS column_name, 'not_null' AS check_kind,
       CAST(location_id AS VARCHAR) AS bad_value
FROM $dim_zone WHERE borough IS NULL
UNION ALL BY NAME
SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, 'unique' AS check_kind,
       CAST(vendor_id AS VARCHAR) AS bad_value, count(*) AS found_rows
FROM $dim_vendor GROUP BY vendor_id HAVING count(*) > 1
