-- The five lines with the lowest line_id.
SELECT line_id, file_name, line_no, value FROM text_lines ORDER BY line_id LIMIT 5
