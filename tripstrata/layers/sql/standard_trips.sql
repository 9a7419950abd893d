-- Doubles pass through text so that they are rounded from their shortest decimal form.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(congestion_surcharge, 0) AS congestion_surcharge,
        coalesce(airport_fee, 0) AS airport_fee,
        coalesce(cbd_congestion_fee, 0) AS cbd_congestion_fee)
    FROM $keyed_trips
), rounded AS (
    SELECT *, list_transform(
        [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount],
        lambda x: CAST(CAST(if(isfinite(x), x, NULL) AS VARCHAR) AS DECIMAL(12, 2))) AS fixed
    FROM filled
)
SELECT trip_id,
       CAST(if(list_contains([1, 2, 6, 7], vendorid), vendorid, -1) AS INT) AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       CAST(if(passenger_count BETWEEN 1 AND 6, passenger_count, NULL) AS INT) AS passenger_count,
       CAST(fixed[1] AS DECIMAL(10, 2)) AS trip_distance_miles,
       CAST(if(ratecodeid BETWEEN 1 AND 6, ratecodeid, 99) AS INT) AS rate_code_id,
       MAP {'Y': true, 'N': false}[upper(trim(store_and_fwd_flag, ' '))] AS is_store_and_forward,
       CAST(if(pulocationid BETWEEN 1 AND 265, pulocationid, 264) AS INT) AS pickup_location_id,
       CAST(if(dolocationid BETWEEN 1 AND 265, dolocationid, 264) AS INT) AS dropoff_location_id,
       CAST(if(payment_type BETWEEN 0 AND 6, payment_type, 5) AS INT) AS payment_type_id,
       upper(nullif(trim(request_source, ' '), '')) AS request_source,
       fixed[2] AS fare_amount,
       fixed[3] AS extra_amount,
       fixed[4] AS mta_tax_amount,
       fixed[5] AS tip_amount,
       fixed[6] AS tolls_amount,
       fixed[7] AS improvement_surcharge_amount,
       fixed[8] AS congestion_surcharge_amount,
       fixed[9] AS airport_fee_amount,
       fixed[10] AS cbd_congestion_fee_amount,
       fixed[11] AS total_amount,
       _source_file AS source_file,
       _source_period AS source_period,
       _source_row_number AS source_row_number,
       _loaded_at AS loaded_at
FROM rounded
