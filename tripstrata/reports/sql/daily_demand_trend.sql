WITH days AS $calendar_activity
SELECT full_date,
       trips,
       revenue,
       (SELECT avg(trips) FROM days e WHERE d.full_date - e.full_date BETWEEN 0 AND 6) AS mean_trips_7d,
       (SELECT trips FROM days e WHERE e.full_date = d.full_date - 364) AS trips_year_before
FROM days d
