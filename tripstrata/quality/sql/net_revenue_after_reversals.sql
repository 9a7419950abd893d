-- The n-th trip of a kind is paired with the n-th reversal of that kind.
WITH numbered AS (
    SELECT *, abs(total_amount) AS magnitude, row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                     dropoff_location_id, total_amount) AS n
    FROM $silver_audit
    WHERE duplicate_rank = 1 AND pickup_datetime IS NOT NULL
      AND (rejection_reason IS NULL OR total_amount < 0)
)
SELECT strftime(pickup_datetime, '%Y-%m') AS year_month,
       count(*) AS trips,
       count(r.total_amount) AS reversed_trips,
       CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(22, 2)) AS gross_revenue,
       CAST(coalesce(-sum(r.total_amount), 0) AS DECIMAL(22, 2)) AS reversed_amount,
       CAST(gross_revenue - reversed_amount AS DECIMAL(22, 2)) AS net_revenue
FROM (FROM numbered WHERE rejection_reason IS NULL) t
LEFT JOIN (FROM numbered WHERE total_amount < 0) r USING (
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, magnitude, n)
GROUP BY year_month
