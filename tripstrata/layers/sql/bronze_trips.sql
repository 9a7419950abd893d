-- Without _bronze_processed_at, which is the time of the run.
SELECT * EXCLUDE (source_file, source_row_number, loaded_at),
       source_file AS _source_file,
       CAST(strptime(nullif(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}'), ''), '%Y-%m') AS DATE)
           AS _source_period,
       source_row_number AS _source_row_number,
       loaded_at AS _loaded_at
FROM $trips_raw
