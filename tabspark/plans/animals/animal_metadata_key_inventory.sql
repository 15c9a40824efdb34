-- Documents containing each top-level key.
WITH k AS (
    SELECT DISTINCT record_id, unnest(json_keys(doc)) AS key_name
    FROM animal_metadata
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
)
SELECT key_name, count(*) AS n_records FROM k GROUP BY key_name
