-- One profile per animal row with class name and the metadata of the smallest matching record.
WITH canon AS (
    SELECT record_id,
           json_extract_string(doc, '$.animal_name') AS animal_name,
           coalesce(json_extract_string(doc, '$.habitat'), json_extract_string(doc, '$.habitats')) AS habitat_type,
           coalesce(json_extract_string(doc, '$.conservation_status'), json_extract_string(doc, '$.conservation'),
                    json_extract_string(doc, '$.status')) AS conservation_type,
           coalesce(json_extract_string(doc, '$.diet'), json_extract_string(doc, '$.diet_type')) AS diet
    FROM animal_metadata
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
),
meta AS (
    SELECT lower(regexp_replace(animal_name, '[^A-Za-z0-9]', '', 'g')) AS name_key,
           arg_min(habitat_type, record_id) AS habitat_type, arg_min(diet, record_id) AS diet,
           arg_min(conservation_type, record_id) AS conservation_type
    FROM canon
    WHERE lower(regexp_replace(animal_name, '[^A-Za-z0-9]', '', 'g')) <> ''
    GROUP BY 1
),
a AS (SELECT *, lower(regexp_replace(animalname, '[^A-Za-z0-9]', '', 'g')) AS name_key FROM zoo_animals)
SELECT a.animalname, a.name_key, a.class_type, c.class_type AS class_name,
       meta.habitat_type, meta.diet, meta.conservation_type
FROM a
LEFT JOIN animal_classes c ON c.class_number = a.class_type
LEFT JOIN meta ON meta.name_key = a.name_key
