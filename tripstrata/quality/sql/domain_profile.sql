WITH tested AS (
    SELECT vendorid IN (1, 2, 6, 7) AS vendorid,
           ratecodeid IN (1, 2, 3, 4, 5, 6, 99) AS ratecodeid,
           payment_type BETWEEN 0 AND 6 AS payment_type,
           pulocationid BETWEEN 1 AND 265 AS pulocationid,
           dolocationid BETWEEN 1 AND 265 AS dolocationid,
           passenger_count BETWEEN 1 AND 6 AS passenger_count
    FROM $trips_raw
)
SELECT column_name,
       count(*) FILTER (inside) AS inside_rows,
       count(*) FILTER (NOT inside) AS outside_rows,
       count(*) FILTER (inside IS NULL) AS null_rows
FROM tested UNPIVOT INCLUDE NULLS (inside FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
