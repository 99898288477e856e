-- Every field of the place files under the names of each file's own header line.
WITH numbered AS (
  SELECT line_id, string_split(line, ' ') AS p, row_number() OVER w AS r, first_value(string_split(line, ' ')) OVER w AS names
  FROM place_lines WHERE line <> ''
  WINDOW w AS (PARTITION BY file_name ORDER BY line_no, line_id)
), fields AS (
  SELECT line_id, p, names, unnest(range(1, len(names) + 1)) AS i FROM numbered WHERE r > 1
)
SELECT line_id, CAST(i AS INTEGER) AS column_no, names[i] AS column_name, nullif(p[i], '') AS value FROM fields
