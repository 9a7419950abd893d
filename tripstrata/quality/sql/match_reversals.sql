WITH audit AS $silver_audit, reversals AS (
    SELECT source_period, total_amount, EXISTS (
        FROM audit t
        WHERE t.vendor_id = r.vendor_id AND t.total_amount = -r.total_amount
          AND t.pickup_datetime = r.pickup_datetime AND t.dropoff_datetime = r.dropoff_datetime
          AND t.pickup_location_id = r.pickup_location_id
          AND t.dropoff_location_id = r.dropoff_location_id) AS has_twin
    FROM audit r
    WHERE rejection_reason = 'TOTAL_NEGATIVO'
)
SELECT source_period,
       count(*) AS reversals,
       count(*) FILTER (has_twin) AS matched_reversals,
       CAST(sum(if(has_twin, total_amount, 0)) AS DECIMAL(22, 2)) AS matched_amount
FROM reversals
GROUP BY source_period
