-- Means are rounded from whole hundredths, where a half is exact.
WITH totals AS (
    SELECT if(grouping(borough) = 0, 'borough_zone', 'zone_name') AS ranking,
           borough,
           zone_name,
           count(*) AS trips,
           CAST(round(avg(CAST(trip_distance_miles * 100 AS BIGINT))) / 100 AS DECIMAL(10, 2))
               AS mean_miles,
           CAST(round(avg(CAST(trip_duration_minutes * 100 AS BIGINT)) / 10) / 10 AS DECIMAL(10, 1))
               AS mean_minutes
    FROM $fact_trips f JOIN $zone_lookup z ON locationid = pickup_location_id
    GROUP BY GROUPING SETS ((borough, zone_name), (zone_name))
)
SELECT ranking,
       CAST(row_number() OVER (
           PARTITION BY ranking ORDER BY trips DESC, borough NULLS LAST, zone_name NULLS LAST) AS INT)
           AS place,
       * EXCLUDE (ranking)
FROM totals
QUALIFY place <= if(ranking = 'borough_zone', 10, 5)
