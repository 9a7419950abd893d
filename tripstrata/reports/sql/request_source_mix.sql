SELECT source_period,
       request_source,
       count(*) AS trips,
       count(*) FILTER (payment_type_id = 0) AS upfront_trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_period) AS share_pct
FROM $fact_trips
GROUP BY source_period, request_source
