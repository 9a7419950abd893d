SELECT column_name, bad_value, count(*) AS row_count
FROM (
    UNPIVOT (
        SELECT CAST(if(vendorid IN (1, 2, 6, 7), NULL, vendorid) AS VARCHAR) AS vendorid,
               CAST(if(ratecodeid IN (1, 2, 3, 4, 5, 6, 99), NULL, ratecodeid) AS VARCHAR) AS ratecodeid,
               CAST(if(payment_type BETWEEN 0 AND 6, NULL, payment_type) AS VARCHAR) AS payment_type,
               CAST(if(passenger_count BETWEEN 1 AND 6, NULL, passenger_count) AS VARCHAR)
                   AS passenger_count,
               if(store_and_fwd_flag IN ('Y', 'N'), NULL, store_and_fwd_flag) AS store_and_fwd_flag
        FROM $trips_raw
    ) ON COLUMNS(*) INTO NAME column_name VALUE bad_value
)
GROUP BY ALL
