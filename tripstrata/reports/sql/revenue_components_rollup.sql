SELECT CASE grouping(pickup_year, pickup_quarter, vendor_id)
           WHEN 0 THEN 'vendor' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS rollup_level,
       pickup_year,
       pickup_quarter,
       vendor_id,
       count(*) AS trips,
       count(*) FILTER (payment_type_id IN (0, 1, 2)) AS paid_trips,
       CAST(sum(COLUMNS('_amount')) AS DECIMAL(22, 2))
FROM (
    SELECT f.*, year AS pickup_year, quarter AS pickup_quarter
    FROM $fact_trips f JOIN $dim_date d ON date_key = pickup_date_key
)
GROUP BY ROLLUP (pickup_year, pickup_quarter, vendor_id)
HAVING count(*) > 0
