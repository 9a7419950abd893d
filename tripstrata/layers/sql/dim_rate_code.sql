SELECT *, rate_code_id IN (2, 3) AS is_airport_rate FROM $rate_code_lookup
