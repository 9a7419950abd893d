SELECT location_id,
       direction,
       strftime(pickup_datetime, '%Y-%m') AS year_month,
       zone_name,
       count(*) AS trips,
       count(*) FILTER (rate_code_id IN (2, 3)) AS airport_rate_trips,
       CAST(sum(airport_fee_amount) AS DECIMAL(22, 2)) AS airport_fees,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       avg(trip_duration_minutes) AS mean_minutes
FROM (
    SELECT *, unnest(['from', 'to']) AS direction,
           unnest([pickup_location_id, dropoff_location_id]) AS zone_id
    FROM $fact_trips
    WHERE pickup_datetime IS NOT NULL
) ends
JOIN $dim_zone z ON location_id = zone_id AND is_airport
GROUP BY ALL
