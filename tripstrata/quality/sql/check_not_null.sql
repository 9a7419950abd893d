SELECT file_name, row_in_file, column_name
FROM (
    UNPIVOT (
        SELECT file_name, row_in_file, COLUMNS([
            'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'trip_distance', 'total_amount']) IS NULL
        FROM $landing_trips
    ) ON COLUMNS(* EXCLUDE (file_name, row_in_file)) INTO NAME column_name VALUE is_missing
)
WHERE is_missing
