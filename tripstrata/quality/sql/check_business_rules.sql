SELECT *
FROM (
    SELECT source_file, source_row_number, trip_id AS trip_key,
           CAST(seconds / 60 AS DECIMAL(12, 2)) AS trip_duration_minutes,
           total_amount, trip_distance_miles, passenger_count
    FROM $tested_trips
)
WHERE false IN (trip_duration_minutes BETWEEN 0.01 AND 1440, total_amount BETWEEN 0 AND 1000,
                trip_distance_miles <= 500, passenger_count BETWEEN 1 AND 6)
