SELECT trip_key, pickup_datetime, dropoff_datetime,
       pd.day_name AS pickup_day_name, pd.is_weekend AS pickup_is_weekend,
       pt.day_part AS pickup_day_part, pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
       dd.day_name AS dropoff_day_name, dd.is_weekend AS dropoff_is_weekend,
       dt.day_part AS dropoff_day_part, dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
       vendor_name, rate_code_description, payment_type_description,
       trip_distance_miles, trip_duration_minutes, total_amount
FROM $fact_trips f
JOIN $dim_date pd ON pd.date_key = pickup_date_key
JOIN $dim_time pt ON pt.time_key = pickup_time_key
JOIN $dim_zone pz ON pz.location_id = pickup_location_id
JOIN $dim_date dd ON dd.date_key = dropoff_date_key
JOIN $dim_time dt ON dt.time_key = dropoff_time_key
JOIN $dim_zone dz ON dz.location_id = dropoff_location_id
JOIN (FROM $vendor_lookup WHERE vendor_id != -1
      UNION ALL VALUES (-1, 'Desconocido (codigo no documentado)')) v USING (vendor_id)
JOIN $dim_rate_code r USING (rate_code_id)
JOIN $dim_payment_type p USING (payment_type_id)
