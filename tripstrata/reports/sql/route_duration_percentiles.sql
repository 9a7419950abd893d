SELECT pickup_location_id,
       dropoff_location_id,
       len(minutes) AS trips,
       minutes[(50 * trips + 99) // 100] AS minutes_p50,
       minutes[(90 * trips + 99) // 100] AS minutes_p90
FROM (
    SELECT pickup_location_id, dropoff_location_id,
           list_sort(list(CAST(trip_duration_minutes AS DOUBLE))) AS minutes
    FROM $fact_trips
    WHERE trip_duration_minutes IS NOT NULL
    GROUP BY ALL
)
