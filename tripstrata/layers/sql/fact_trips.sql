SELECT trip_id AS trip_key,
       CAST(strftime(pickup_datetime, '%Y%m%d') AS INT) AS pickup_date_key,
       CAST(hour(pickup_datetime) AS INT) AS pickup_time_key,
       CAST(strftime(dropoff_datetime, '%Y%m%d') AS INT) AS dropoff_date_key,
       CAST(hour(dropoff_datetime) AS INT) AS dropoff_time_key,
       * EXCLUDE (trip_id, source_file, loaded_at),
       CAST((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60 AS DECIMAL(10, 2))
           AS trip_duration_minutes
FROM $silver_trips
