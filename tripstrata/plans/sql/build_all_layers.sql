-- In a first build, a skipped table does not exist.
SELECT s.*, row_count, total_sum
FROM $table_statuses s
LEFT JOIN $table_contents c ON c.table_name = s.table_name AND status != 'skipped'
