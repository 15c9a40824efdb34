-- Canonical fields of every metadata document that is a JSON object.
WITH canon AS (
    SELECT record_id,
           json_extract_string(doc, '$.animal_name') AS animal_name,
           coalesce(json_extract_string(doc, '$.habitat'), json_extract_string(doc, '$.habitats')) AS habitat_type,
           coalesce(json_extract_string(doc, '$.conservation_status'), json_extract_string(doc, '$.conservation'),
                    json_extract_string(doc, '$.status')) AS conservation_type,
           coalesce(json_extract_string(doc, '$.diet'), json_extract_string(doc, '$.diet_type')) AS diet
    FROM animal_metadata
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
)
SELECT * FROM canon
