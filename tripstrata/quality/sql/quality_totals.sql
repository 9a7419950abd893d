SELECT *, 100 * row_count / (SELECT count(*) FROM $trips_raw) AS share_pct
FROM (
    SELECT quality_result, CAST(sum(row_count) AS BIGINT) AS row_count
    FROM $silver_quality_summary
    GROUP BY quality_result
)
ORDER BY row_count DESC
