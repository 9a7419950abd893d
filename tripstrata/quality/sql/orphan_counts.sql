WITH trips AS (
    SELECT false AS is_raw, pickup_date_key, dropoff_date_key, pickup_time_key, dropoff_time_key,
           pickup_location_id, dropoff_location_id, vendor_id, rate_code_id, payment_type_id
    FROM $fact_trips
    UNION ALL
    SELECT true,
           CAST(strftime(tpep_pickup_datetime, '%Y%m%d') AS BIGINT),
           CAST(strftime(tpep_dropoff_datetime, '%Y%m%d') AS BIGINT),
           hour(tpep_pickup_datetime), hour(tpep_dropoff_datetime),
           pulocationid, dolocationid, vendorid, ratecodeid, payment_type
    FROM $trips_raw
), uses AS (
    FROM trips UNPIVOT INCLUDE NULLS (key FOR foreign_key IN (COLUMNS(* EXCLUDE (is_raw))))
)
SELECT foreign_key,
       count(*) FILTER (known.key IS NULL AND is_raw) AS raw_orphans,
       count(*) FILTER (known.key IS NULL AND NOT is_raw) AS fact_orphans
FROM uses LEFT JOIN $dimension_keys known USING (foreign_key, key)
GROUP BY foreign_key
