SELECT _source_file AS source_file,
       _source_row_number AS source_row_number,
       trip_id,
       count(*) OVER (PARTITION BY trip_id) AS copies,
       md5(array_to_string([UNPACK(coalesce(CAST(COLUMNS([
           'vendorid', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
           'payment_type', 'request_source']) AS VARCHAR), '_null_'))], '|')) AS code_key
FROM $keyed_trips
