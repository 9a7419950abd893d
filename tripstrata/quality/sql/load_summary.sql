SELECT if(length(source_file) < 15, '', left(right(source_file, 15), 7)) AS load_month,
       count(*) AS row_count,
       max(loaded_at) AS last_loaded_at
FROM $trips_raw
GROUP BY ALL
ORDER BY load_month
