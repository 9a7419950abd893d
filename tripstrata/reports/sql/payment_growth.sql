SELECT payment_type_description,
       CAST(sum(if(year_month = '2025-01', trips, 0)) AS BIGINT) AS base_trips,
       CAST(sum(if(year_month = '2026-07', trips, 0)) AS BIGINT) AS later_trips,
       100 * (later_trips - base_trips) / nullif(base_trips, 0) AS growth_pct
FROM $revenue_by_month_payment
WHERE year_month IN ('2025-01', '2026-07')
GROUP BY payment_type_description
