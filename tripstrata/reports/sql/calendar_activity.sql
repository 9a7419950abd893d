SELECT d.*, count(trip_key) AS trips, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM $dim_date d LEFT JOIN $fact_trips f ON full_date = CAST(pickup_datetime AS DATE)
GROUP BY ALL
