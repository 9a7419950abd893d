SELECT *, file_rows - raw_rows AS difference, file_rows = raw_rows AS counts_match
FROM (
    SELECT file_name,
           (SELECT count(*) FROM $landing_trips t WHERE t.file_name = f.file_name) AS file_rows,
           (SELECT count(*) FROM $trips_raw WHERE ends_with(source_file, f.file_name)) AS raw_rows
    FROM $landing_files f
)
