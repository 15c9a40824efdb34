-- Seasons present among current matches, with their match counts.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
)
SELECT year, count(*) AS matches FROM cur WHERE year IS NOT NULL GROUP BY year
