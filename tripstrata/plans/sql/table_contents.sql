-- What each table holds once it is built.
SELECT table_name, row_count, CAST(total_sum AS DECIMAL(22, 2)) AS total_sum
FROM (
    SELECT 'silver_audit' AS table_name, count(*) AS row_count, sum(total_amount) AS total_sum
    FROM $silver_audit
    UNION ALL SELECT 'silver_trips', count(*), sum(total_amount) FROM $silver_trips
    UNION ALL SELECT 'fact_trips', count(*), sum(total_amount) FROM $fact_trips
    UNION ALL SELECT 'silver_quality_summary', count(*), NULL FROM $silver_quality_summary
    UNION ALL SELECT 'trips_raw', count(*), NULL FROM $trips_raw
    UNION ALL SELECT 'bronze_trips', count(*), NULL FROM $bronze_trips
    UNION ALL SELECT 'zone_lookup', count(*), NULL FROM $zone_lookup
    UNION ALL SELECT 'vendor_lookup', count(*), NULL FROM $vendor_lookup
    UNION ALL SELECT 'rate_code_lookup', count(*), NULL FROM $rate_code_lookup
    UNION ALL SELECT 'payment_type_lookup', count(*), NULL FROM $payment_type_lookup
    UNION ALL SELECT 'dim_date', count(*), NULL FROM $dim_date
    UNION ALL SELECT 'dim_time', count(*), NULL FROM $dim_time
    UNION ALL SELECT 'dim_zone', count(*), NULL FROM $dim_zone
    UNION ALL SELECT 'dim_vendor', count(*), NULL FROM $dim_vendor
    UNION ALL SELECT 'dim_rate_code', count(*), NULL FROM $dim_rate_code
    UNION ALL SELECT 'dim_payment_type', count(*), NULL FROM $dim_payment_type
)
