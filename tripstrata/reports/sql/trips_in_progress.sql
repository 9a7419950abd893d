-- One row for every second of every trip, counted per second and then per hour.
WITH seconds AS (
    SELECT trip_key,
           unnest(range(date_trunc('second', pickup_datetime), date_trunc('second', dropoff_datetime),
                        INTERVAL 1 SECOND)) AS instant
    FROM $fact_trips
), levels AS (
    SELECT *, count(*) OVER (PARTITION BY instant) AS level FROM seconds
)
SELECT date_trunc('hour', instant) AS hour_start,
       count(DISTINCT trip_key) AS active_trips,
       max(level) AS peak_trips,
       first(instant ORDER BY level DESC, instant) AS peak_at,
       count(*) AS busy_seconds
FROM levels
GROUP BY hour_start
