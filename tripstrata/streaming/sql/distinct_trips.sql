-- Without the lineage, since any copy may be the one that is kept.
SELECT DISTINCT * EXCLUDE (source_file, source_row_number, loaded_at) FROM $trips_raw
