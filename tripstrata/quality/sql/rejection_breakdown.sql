SELECT rejection_reason,
       payment_type_id,
       count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY rejection_reason) AS share_pct
FROM $silver_audit
WHERE rejection_reason IS NOT NULL
GROUP BY rejection_reason, payment_type_id
