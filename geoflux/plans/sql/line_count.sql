-- Lines per text file.
SELECT file_name, count(*) AS lines FROM text_lines GROUP BY file_name
