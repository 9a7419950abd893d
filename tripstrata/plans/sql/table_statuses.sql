-- The outcome of a gated build. Later checks in a chain only matter if the earlier ones passed,
-- so all of them can be taken from tables built without gates.
WITH failures AS (
    SELECT table_name, CAST(count(*) FILTER (NOT passed) AS INT) AS failed
    FROM $check_results
    GROUP BY table_name
), lineage (table_name, sources) AS (
    VALUES ('bronze_trips', ['trips_raw']),
           ('silver_audit', ['trips_raw', 'bronze_trips']),
           ('silver_trips', ['trips_raw', 'bronze_trips', 'silver_audit']),
           ('silver_quality_summary', ['trips_raw', 'bronze_trips', 'silver_audit']),
           ('fact_trips', ['trips_raw', 'bronze_trips', 'silver_audit', 'silver_trips']),
           ('dim_zone', ['zone_lookup']),
           ('dim_vendor', ['vendor_lookup']),
           ('dim_rate_code', ['rate_code_lookup']),
           ('dim_payment_type', ['payment_type_lookup'])
), gated AS (
    SELECT table_name, failed,
           list_has_any(sources, (SELECT list(table_name) FROM failures WHERE failed > 0)) AS blocked
    FROM failures LEFT JOIN lineage USING (table_name)
)
SELECT table_name,
       CASE WHEN blocked THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'ok' END AS status,
       if(blocked, NULL, failed) AS failed_checks
FROM gated
