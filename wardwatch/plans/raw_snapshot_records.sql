-- Each '.csv' snapshot body as one unkeyed JSON string record on the thermo topic.
SELECT object_key, 'smartthermo' AS topic, CAST(NULL AS BLOB) AS msg_key, CAST(to_json(body) AS VARCHAR) AS msg_value
FROM thermo_objects WHERE ends_with(object_key, '.csv')
