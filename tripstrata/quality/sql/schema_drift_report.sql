WITH declared AS (
    SELECT list(column_name) AS names
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, source_row_number, loaded_at) FROM $trips_raw)
), candidates AS (
    SELECT file_name, column_names, names,
           unnest(list_distinct(names || [lower(name) FOR name IN column_names])) AS column_name
    FROM $landing_files, declared
), spelled AS (
    SELECT *, [name FOR name IN column_names IF lower(name) = column_name][1] AS file_spelling
    FROM candidates
), filled AS (
    UNPIVOT (SELECT file_name AS file, count(COLUMNS(*)) FROM $landing_trips GROUP BY 1)
    ON COLUMNS(* EXCLUDE (file)) INTO NAME name VALUE held
)
SELECT file_name,
       column_name,
       CASE WHEN file_spelling IS NULL THEN 'missing'
            WHEN list_contains(names, column_name) THEN 'matched'
            ELSE 'undeclared' END AS status,
       file_spelling,
       if(file_spelling IS NULL, 0, coalesce(held, 0)) AS filled_rows
FROM spelled LEFT JOIN filled ON file = file_name AND name = column_name
