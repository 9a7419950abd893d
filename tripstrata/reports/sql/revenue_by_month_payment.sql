SELECT strftime(pickup_datetime, '%Y-%m') AS year_month,
       payment_type_description,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue,
       CAST(round(revenue * 0.000001, 2) AS DECIMAL(16, 2)) AS revenue_millions
FROM $fact_trips f JOIN $payment_type_lookup p USING (payment_type_id)
WHERE year(pickup_datetime) IN (2025, 2026)
GROUP BY year_month, payment_type_description
ORDER BY year_month, trips DESC
