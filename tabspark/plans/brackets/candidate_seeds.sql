-- Seeds 0-15 of every cohort by score (finite win rate) descending, then team.
WITH c AS (SELECT DISTINCT * FROM finalist_candidates),
sc AS (SELECT cohort_id, team, CASE WHEN isfinite(win_rate) THEN win_rate END AS score FROM c),
seeds AS (
    SELECT cohort_id, team, score,
           CAST(row_number() OVER (PARTITION BY cohort_id ORDER BY score DESC NULLS LAST, team) - 1 AS INTEGER) AS seed,
           count(*) OVER (PARTITION BY cohort_id) AS n_all
    FROM sc
)
SELECT cohort_id, seed, team, score FROM seeds WHERE seed < 16
