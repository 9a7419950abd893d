SELECT origin.borough AS pickup_borough,
       destination.borough AS dropoff_borough,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       avg(trip_distance_miles) AS mean_miles,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin.borough) AS origin_share_pct
FROM $fact_trips f
JOIN $zone_lookup origin ON origin.locationid = pickup_location_id
JOIN $zone_lookup destination ON destination.locationid = dropoff_location_id
GROUP BY origin.borough, destination.borough
