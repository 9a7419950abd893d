SELECT source_period,
       a.vendor_id,
       vendor_name,
       count(*) AS row_count,
       count(*) FILTER (rejection_reason IS NULL AND duplicate_rank = 1) AS valid_rows,
       count(rejection_reason) AS rejected_rows,
       count(*) FILTER (rejection_reason IS NULL AND duplicate_rank > 1) AS repeated_rows,
       count(*) FILTER (pickup_datetime < source_period) AS late_rows,
       count(*) FILTER (pickup_datetime >= source_period + INTERVAL 1 MONTH) AS early_rows,
       100 * count(rejection_reason) / count(*) AS rejected_pct
FROM $silver_audit a LEFT JOIN $dim_vendor v ON a.vendor_id = v.vendor_id
GROUP BY ALL
