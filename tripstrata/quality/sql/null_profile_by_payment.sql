SELECT payment_type,
       count(*) AS row_count,
       count(*) - count(passenger_count) AS null_passenger_count,
       count(*) - count(ratecodeid) AS null_ratecodeid,
       count(*) - count(store_and_fwd_flag) AS null_store_and_fwd_flag,
       count(*) - count(congestion_surcharge) AS null_congestion_surcharge,
       count(*) - count(airport_fee) AS null_airport_fee
FROM $trips_raw
GROUP BY payment_type
ORDER BY row_count DESC
