SELECT t.*, count(trip_key) AS trips, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM $dim_time t LEFT JOIN $fact_trips f ON hour_of_day = hour(pickup_datetime)
GROUP BY ALL
