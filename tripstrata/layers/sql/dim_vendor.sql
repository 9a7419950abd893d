SELECT * FROM $vendor_lookup
UNION ALL
VALUES (-1, 'Desconocido (codigo no documentado)')
