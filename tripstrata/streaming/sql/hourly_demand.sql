SELECT date_trunc('hour', pickup_datetime) AS pickup_hour,
       borough,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue
FROM $tested_trips t LEFT JOIN $zone_lookup z ON locationid = pickup_location_id
WHERE broken = [] AND pickup_datetime IS NOT NULL
GROUP BY ALL
