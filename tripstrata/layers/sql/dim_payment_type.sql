SELECT *, payment_type_id IN (0, 1, 2) AS is_paid_trip FROM $payment_type_lookup
