SELECT d.year_month, t.day_part, z.is_airport AS from_airport, v.vendor_name,
       r.is_airport_rate, p.is_paid_trip,
       count(*) AS trips,
       CAST(sum(f.tip_amount) AS DECIMAL(22, 2)) AS tips,
       CAST(sum(f.total_amount) AS DECIMAL(22, 2)) AS revenue
FROM $fact_trips f
JOIN $dim_date d ON d.date_key = f.pickup_date_key
JOIN $dim_time t ON t.time_key = f.pickup_time_key
JOIN $dim_zone z ON z.location_id = f.pickup_location_id
JOIN $dim_vendor v ON v.vendor_id = f.vendor_id
JOIN $dim_rate_code r ON r.rate_code_id = f.rate_code_id
JOIN $dim_payment_type p ON p.payment_type_id = f.payment_type_id
GROUP BY ALL
