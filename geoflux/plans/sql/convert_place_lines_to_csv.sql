-- Place data lines with every field kept as text.
WITH split AS (
  SELECT line_id, string_split(line, ' ') AS p FROM place_lines
  WHERE line <> 'Latitude Longitude Link' AND line <> ''
)
SELECT line_id, nullif(p[1], '') AS Latitude, nullif(p[2], '') AS Longitude, nullif(p[3], '') AS Link FROM split
