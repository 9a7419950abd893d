SELECT source_file, source_row_number, count(*) AS occurrences
FROM $trips_snapshot
WHERE source_file IS NOT NULL AND source_row_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
