SELECT source_file, source_row_number,
       * EXCLUDE (trip_id, source_file, source_period, source_row_number, loaded_at)
FROM $standard_trips
