SELECT source_period,
       coalesce(rejection_reason, if(duplicate_rank = 1, 'VALIDO', 'DUPLICADO_EXACTO')) AS quality_result,
       count(*) AS row_count
FROM $silver_audit
GROUP BY ALL
