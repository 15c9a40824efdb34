-- Every candidate with its score and whether it wins its cohort's 16-team bracket.
WITH c AS (SELECT DISTINCT * FROM finalist_candidates),
sc AS (SELECT cohort_id, team, CASE WHEN isfinite(win_rate) THEN win_rate END AS score FROM c),
seeds AS (
    SELECT cohort_id, team, score,
           CAST(row_number() OVER (PARTITION BY cohort_id ORDER BY score DESC NULLS LAST, team) - 1 AS INTEGER) AS seed,
           count(*) OVER (PARTITION BY cohort_id) AS n_all
    FROM sc
),
e1 AS (SELECT cohort_id, 16 AS n, seed AS slot, team, score FROM seeds WHERE n_all >= 16 AND seed < 16),
m1 AS (
    SELECT a.cohort_id, a.n, 1 AS round_no, a.n // 1 AS k, a.slot // 2 + 1 AS match_no,
           a.team AS t1, b.team AS t2, a.score AS s1, b.score AS s2,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.team ELSE b.team END AS winner,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.score ELSE b.score END AS ws
    FROM e1 a JOIN e1 b ON a.cohort_id = b.cohort_id AND a.slot % 2 = 0 AND b.slot = a.slot + 1
),
e2 AS (SELECT cohort_id, n, match_no - 1 AS slot, winner AS team, ws AS score FROM m1),
m2 AS (
    SELECT a.cohort_id, a.n, 2 AS round_no, a.n // 2 AS k, a.slot // 2 + 1 AS match_no,
           a.team AS t1, b.team AS t2, a.score AS s1, b.score AS s2,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.team ELSE b.team END AS winner,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.score ELSE b.score END AS ws
    FROM e2 a JOIN e2 b ON a.cohort_id = b.cohort_id AND a.slot % 2 = 0 AND b.slot = a.slot + 1
),
e3 AS (SELECT cohort_id, n, match_no - 1 AS slot, winner AS team, ws AS score FROM m2),
m3 AS (
    SELECT a.cohort_id, a.n, 3 AS round_no, a.n // 4 AS k, a.slot // 2 + 1 AS match_no,
           a.team AS t1, b.team AS t2, a.score AS s1, b.score AS s2,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.team ELSE b.team END AS winner,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.score ELSE b.score END AS ws
    FROM e3 a JOIN e3 b ON a.cohort_id = b.cohort_id AND a.slot % 2 = 0 AND b.slot = a.slot + 1
),
e4 AS (SELECT cohort_id, n, match_no - 1 AS slot, winner AS team, ws AS score FROM m3),
m4 AS (
    SELECT a.cohort_id, a.n, 4 AS round_no, a.n // 8 AS k, a.slot // 2 + 1 AS match_no,
           a.team AS t1, b.team AS t2, a.score AS s1, b.score AS s2,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.team ELSE b.team END AS winner,
           CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND a.score > b.score THEN a.score ELSE b.score END AS ws
    FROM e4 a JOIN e4 b ON a.cohort_id = b.cohort_id AND a.slot % 2 = 0 AND b.slot = a.slot + 1
),
allm AS (
    SELECT * FROM m1
    UNION ALL SELECT * FROM m2
    UNION ALL SELECT * FROM m3
    UNION ALL SELECT * FROM m4
)
SELECT sc.cohort_id, sc.team, sc.score AS probability_finalist,
       CASE WHEN m4.winner IS NULL THEN 0 ELSE 1 END AS predicted_champion
FROM sc LEFT JOIN m4 ON m4.cohort_id = sc.cohort_id AND m4.winner = sc.team
