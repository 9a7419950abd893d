-- The values that each foreign key of the fact table may hold.
SELECT unnest(['pickup_date_key', 'dropoff_date_key']) AS foreign_key, date_key AS key FROM $dim_date
UNION ALL SELECT unnest(['pickup_time_key', 'dropoff_time_key']), time_key FROM $dim_time
UNION ALL SELECT unnest(['pickup_location_id', 'dropoff_location_id']), location_id FROM $dim_zone
UNION ALL SELECT 'vendor_id', vendor_id FROM $dim_vendor
UNION ALL SELECT 'rate_code_id', rate_code_id FROM $dim_rate_code
UNION ALL SELECT 'payment_type_id', payment_type_id FROM $dim_payment_type
