SELECT payment_type_id,
       count(*) AS trips,
       count(*) FILTER (trip_distance_miles = 0) AS zero_distance,
       count(*) FILTER (fare_amount < 0 AND total_amount >= 0) AS negative_fare,
       count(*) FILTER (total_amount != list_sum([
           0, fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
           improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount,
           cbd_congestion_fee_amount])) AS total_mismatch
FROM $silver_trips
GROUP BY payment_type_id
