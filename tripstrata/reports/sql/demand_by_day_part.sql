-- Means are rounded from whole cents, where a half is exact.
SELECT day_part,
       isodow(pickup_datetime) > 5 AS is_weekend,
       count(*) AS trips,
       CAST(round(avg(CAST(tip_amount * 100 AS BIGINT))) / 100 AS DECIMAL(12, 2)) AS mean_tip,
       CAST(round(avg(CAST(total_amount * 100 AS BIGINT))) / 100 AS DECIMAL(12, 2)) AS mean_total
FROM $fact_trips f JOIN $dim_time t ON time_key = pickup_time_key
WHERE year(pickup_datetime) IN (2025, 2026)
GROUP BY ALL
ORDER BY day_part, is_weekend
