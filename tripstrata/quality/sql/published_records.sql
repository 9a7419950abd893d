-- The records of the listed files, with null in every column that a file does not have.
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY row_in_file) AS position,
       if(list_contains(present, alias(COLUMNS(t.* EXCLUDE (file_name, row_in_file)))),
          COLUMNS(t.* EXCLUDE (file_name, row_in_file)), NULL)
FROM (SELECT * REPLACE (CAST(passenger_count AS BIGINT) AS passenger_count) FROM $landing_trips) t
JOIN (SELECT file_name, [lower(name) FOR name IN column_names] AS present FROM $landing_files) f
    USING (file_name)
