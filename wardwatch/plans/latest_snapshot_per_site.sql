-- Rows of each site's snapshot with the greatest '.csv' key.
WITH docs AS (
  SELECT split_part(object_key, '/', 1) AS site, object_key, list_transform(string_split(trim(body, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), chr(10)), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11))) AS lines
  FROM thermo_objects
  WHERE (split_part(object_key, '/', 1), object_key) IN (SELECT (split_part(object_key, '/', 1), max(object_key)) FROM thermo_objects WHERE ends_with(object_key, '.csv') GROUP BY split_part(object_key, '/', 1))),
rows AS (
  SELECT site, object_key, string_split(lines[1], ',') AS header,
         unnest(lines[2:]) AS line, unnest(generate_series(1, len(lines) - 1)) AS line_no
  FROM docs WHERE len(lines) > 1)
SELECT site, object_key, CAST(line_no AS INTEGER) AS line_no,
       string_split(line, ',')[list_position(header, 'timestamp')] AS timestamp,
       string_split(line, ',')[list_position(header, 'room_id')] AS room_id,
       TRY_CAST(string_split(line, ',')[list_position(header, 'temperature')] AS DOUBLE) AS temperature
FROM rows
