UNPIVOT (
    SELECT source_file, source_row_number,
           if(vendorid IN (SELECT vendor_id FROM $vendor_lookup), NULL, vendorid) AS vendorid,
           if(ratecodeid IN (SELECT rate_code_id FROM $rate_code_lookup), NULL, ratecodeid)
               AS ratecodeid,
           if(payment_type IN (SELECT payment_type_id FROM $payment_type_lookup), NULL, payment_type)
               AS payment_type,
           if(pulocationid IN (SELECT locationid FROM $zone_lookup), NULL, pulocationid) AS pulocationid,
           if(dolocationid IN (SELECT locationid FROM $zone_lookup), NULL, dolocationid) AS dolocationid
    FROM $trips_raw
) ON COLUMNS(* EXCLUDE (source_file, source_row_number)) INTO NAME column_name VALUE missing_key
