SELECT * RENAME (locationid AS location_id),
       zone_name IN ('Velmora Airport', 'Quillon Airport', 'Drexhollow Airport') AS is_airport,
       locationid IN (264, 265) AS is_unknown_zone
FROM $zone_lookup
