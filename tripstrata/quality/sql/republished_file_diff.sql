WITH held AS (
    SELECT file_name, r.* EXCLUDE (source_file, source_row_number, loaded_at)
    FROM $trips_raw r JOIN $landing_files f ON ends_with(source_file, file_name)
), offered AS (
    SELECT * EXCLUDE (position, ride_pass_credit) FROM $published_records
), fates AS (
    SELECT file_name, 'kept' AS fate FROM (FROM held INTERSECT ALL FROM offered)
    UNION ALL SELECT file_name, 'removed' FROM (FROM held EXCEPT ALL FROM offered)
    UNION ALL SELECT file_name, 'added' FROM (FROM offered EXCEPT ALL FROM held)
)
SELECT file_name,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows
FROM $landing_files f LEFT JOIN fates USING (file_name)
GROUP BY file_name
