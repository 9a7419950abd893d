-- The 79 checks. Each map holds the violations of one kind of check, by column.
WITH raw AS (FROM $trips_raw), bronze AS $bronze_trips, audit AS $silver_audit,
silver AS $silver_trips, summary AS $silver_quality_summary, fact AS $fact_trips,
key_values (table_name, column_name, value) AS (
    SELECT 'silver_trips', 'trip_id', trip_id FROM silver
    UNION ALL SELECT 'fact_trips', 'trip_key', trip_key FROM fact
    UNION ALL SELECT 'zone_lookup', 'locationid', locationid FROM $zone_lookup
    UNION ALL SELECT 'vendor_lookup', 'vendor_id', vendor_id FROM $vendor_lookup
    UNION ALL SELECT 'rate_code_lookup', 'rate_code_id', rate_code_id FROM $rate_code_lookup
    UNION ALL SELECT 'payment_type_lookup', 'payment_type_id', payment_type_id FROM $payment_type_lookup
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM $dim_date
    UNION ALL SELECT 'dim_date', 'full_date', full_date FROM $dim_date
    UNION ALL SELECT 'dim_time', 'time_key', time_key FROM $dim_time
    UNION ALL SELECT 'dim_zone', 'location_id', location_id FROM $dim_zone
    UNION ALL SELECT 'dim_vendor', 'vendor_id', vendor_id FROM $dim_vendor
    UNION ALL SELECT 'dim_rate_code', 'rate_code_id', rate_code_id FROM $dim_rate_code
    UNION ALL SELECT 'dim_payment_type', 'payment_type_id', payment_type_id FROM $dim_payment_type
), key_counts AS (
    SELECT *, count(*) AS n FROM key_values GROUP BY ALL
), foreign_keys AS (
    FROM fact UNPIVOT INCLUDE NULLS (key FOR foreign_key IN (
        pickup_date_key, pickup_time_key, dropoff_date_key, dropoff_time_key, pickup_location_id,
        dropoff_location_id, vendor_id, rate_code_id, payment_type_id))
), by_column (table_name, check_kind, counts) AS (
    SELECT 'trips_raw', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS(['source_file', 'source_row_number', 'loaded_at'])) FROM raw) c
    UNION ALL SELECT 'bronze_trips', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS([
            '_source_file', '_source_period', '_source_row_number', '_loaded_at'])) FROM bronze) c
    UNION ALL SELECT 'silver_audit', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS(['trip_id', 'duplicate_rank'])) FROM audit) c
    UNION ALL SELECT 'silver_quality_summary', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS(['quality_result', 'row_count'])) FROM summary) c
    UNION ALL SELECT 'silver_trips', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS([
            'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'trip_distance_miles', 'rate_code_id',
            'pickup_location_id', 'dropoff_location_id', 'payment_type_id', 'total_amount',
            'source_period'])) FROM silver) c
    UNION ALL SELECT 'fact_trips', 'not_null', CAST(c AS MAP(VARCHAR, BIGINT)) FROM (
        SELECT count(*) - count(COLUMNS('_(date|time)_key|_id|^trip_d|total_amount')) FROM fact) c
    UNION ALL SELECT 'dim_zone', 'not_null', MAP {'borough': count(*) - count(borough)} FROM $dim_zone
    UNION ALL SELECT 'silver_audit', 'accepted_values', MAP {
        'rejection_reason': count(DISTINCT rejection_reason) FILTER (rejection_reason NOT IN (
            'PICKUP_FUERA_DEL_PERIODO', 'DURACION_NO_POSITIVA', 'DURACION_MAYOR_24H',
            'TOTAL_NEGATIVO', 'TOTAL_ATIPICO', 'DISTANCIA_ATIPICA'))} FROM audit
    UNION ALL SELECT 'silver_trips', 'accepted_values', MAP {
        'vendor_id': count(DISTINCT vendor_id) FILTER (vendor_id NOT IN (1, 2, 6, 7, -1)),
        'passenger_count': count(DISTINCT passenger_count) FILTER (passenger_count NOT BETWEEN 1 AND 6),
        'rate_code_id': count(DISTINCT rate_code_id) FILTER (rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)),
        'payment_type_id': count(DISTINCT payment_type_id) FILTER (payment_type_id NOT BETWEEN 0 AND 6)
        } FROM silver
    UNION ALL SELECT 'dim_time', 'accepted_values', MAP {
        'day_part': count(DISTINCT day_part) FILTER (
            day_part NOT IN ('Madrugada', 'Manana', 'Tarde', 'Noche'))} FROM $dim_time
), results (table_name, column_name, check_kind, violations) AS (
    SELECT table_name, unnest(map_keys(counts)), check_kind, unnest(map_values(counts)) FROM by_column
    UNION ALL
    SELECT table_name, column_name, 'unique', count(value) FILTER (n > 1) FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', count(*) - count(value) FROM key_values GROUP BY ALL
    UNION ALL
    SELECT 'fact_trips', foreign_key, 'relationships', count(f.key) FILTER (known.key IS NULL)
    FROM foreign_keys f LEFT JOIN $dimension_keys known USING (foreign_key, key) GROUP BY foreign_key
    UNION ALL
    SELECT 'fact_trips', '*', 'business_rules', count(*) FROM fact
    WHERE false IN (trip_duration_minutes BETWEEN 0.01 AND 1440, total_amount BETWEEN 0 AND 1000,
                    trip_distance_miles <= 500, passenger_count BETWEEN 1 AND 6)
    UNION ALL
    SELECT 'bronze_trips', '*', 'reconcile', count(*) FROM (
        SELECT 1 FROM (SELECT source_file, 1 AS n FROM raw UNION ALL SELECT _source_file, -1 FROM bronze)
        GROUP BY source_file HAVING sum(n) != 0)
    UNION ALL
    SELECT 'silver_trips', '*', 'reconcile', CAST(
        [coalesce(sum(row_count), 0), coalesce(sum(row_count) FILTER (quality_result = 'VALIDO'), 0)]
        != [(SELECT count(*) FROM bronze), (SELECT count(*) FROM silver)] AS BIGINT) FROM summary
    UNION ALL
    SELECT 'fact_trips', '*', 'reconcile', CAST(count(*) != (SELECT count(*) FROM silver) AS BIGINT)
    FROM fact
)
SELECT *, violations = 0 AS passed FROM results
