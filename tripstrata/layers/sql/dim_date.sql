SELECT CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key,
       full_date,
       CAST(year(full_date) AS INT) AS year,
       CAST(quarter(full_date) AS INT) AS quarter,
       CAST(month(full_date) AS INT) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(full_date)] AS month_name,
       strftime(full_date, '%Y-%m') AS year_month,
       CAST(day(full_date) AS INT) AS day_of_month,
       CAST(isodow(full_date) AS INT) AS day_of_week,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(full_date)]
           AS day_name,
       CAST(week(full_date) AS INT) AS iso_week,
       isodow(full_date) > 5 AS is_weekend
FROM (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE)
        AS full_date
)
