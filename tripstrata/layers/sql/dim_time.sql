SELECT CAST(h AS INT) AS time_key,
       CAST(h AS INT) AS hour_of_day,
       printf('%02d:00-%02d:59', h, h) AS hour_label,
       day_part,
       h BETWEEN 16 AND 19 AS is_rush_hour_window
FROM (
    SELECT day_part, unnest(generate_series(first_hour, last_hour)) AS h
    FROM (VALUES ('Madrugada', 0, 5), ('Manana', 6, 11), ('Tarde', 12, 18), ('Noche', 19, 23))
        AS parts (day_part, first_hour, last_hour)
)
