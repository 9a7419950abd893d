WITH trips AS $standard_trips
SELECT source_file, source_row_number, pickup_datetime, total_amount, twins
FROM trips JOIN (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           -total_amount AS total_amount, count(*) AS twins
    FROM trips
    WHERE total_amount > 0
    GROUP BY ALL
) USING (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         total_amount)
