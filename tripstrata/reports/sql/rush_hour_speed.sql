SELECT borough,
       isodow(pickup_datetime) > 5 AS is_weekend,
       hour(pickup_datetime) BETWEEN 16 AND 19 AS is_rush_hour_window,
       count(*) AS trips,
       CAST(sum(trip_distance_miles) AS DECIMAL(22, 2)) AS total_miles,
       CAST(sum(trip_duration_minutes) AS DECIMAL(22, 2)) AS total_minutes,
       60 * sum(trip_distance_miles) / sum(trip_duration_minutes) AS mph
FROM $fact_trips f JOIN $zone_lookup z ON locationid = pickup_location_id
WHERE trip_distance_miles > 0 AND trip_duration_minutes > 0
GROUP BY ALL
