-- Rows per label value and the class-balancing weight n / (k * n_rows).
WITH mt AS (
    SELECT * FROM (
    WITH cur AS (
        SELECT * FROM match_records
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
    ),
    m AS (
        SELECT * FROM cur
        WHERE year IS NOT NULL AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL
    ),
    s AS (
        SELECT year, home_team_name AS team, home_team_goals AS gf, away_team_goals AS ga FROM m
        UNION ALL
        SELECT year, away_team_name, away_team_goals, home_team_goals FROM m
    ),
    stats AS (
        SELECT year, team,
               CAST(coalesce(sum(gf), 0) AS BIGINT) AS goals_for,
               CAST(coalesce(sum(ga), 0) AS BIGINT) AS goals_against,
               count(*) AS matches_played,
               CAST(coalesce(sum(gf), 0) - coalesce(sum(ga), 0) AS BIGINT) AS goal_diff,
               count(*) FILTER (WHERE gf > ga) AS wins,
               CAST(count(*) FILTER (WHERE gf > ga) AS DOUBLE) / count(*) AS win_rate
        FROM s GROUP BY year, team
    ),
    fin AS (
        SELECT DISTINCT year, team FROM (
            SELECT year, home_team_name AS team FROM cur WHERE contains(lower(stage), 'final')
            UNION ALL
            SELECT year, away_team_name FROM cur WHERE contains(lower(stage), 'final')
        ) WHERE year IS NOT NULL AND team IS NOT NULL
    ),
    base AS (
        SELECT s.*, r.confederation, r.appearances, q.players_listed,
               CASE WHEN fin.team IS NULL THEN 0 ELSE 1 END AS is_finalist
        FROM stats s
        LEFT JOIN team_registry r ON r.team = s.team
        LEFT JOIN (
            SELECT year, regexp_replace(team, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team, players_listed
            FROM squad_lists WHERE year IS NOT NULL
        ) q ON q.year = s.year AND q.team = s.team
        LEFT JOIN fin ON fin.year = s.year AND fin.team = s.team
        WHERE s.year BETWEEN 1998 AND 2022
    ),
    ym AS (SELECT year, median(players_listed) AS md FROM base GROUP BY year),
    f1 AS (
        SELECT base.*, coalesce(CAST(players_listed AS DOUBLE), ym.md) AS pl
        FROM base LEFT JOIN ym ON ym.year = base.year
    ),
    gm AS (SELECT median(pl) AS g FROM f1)
    SELECT year, team, goals_for, goals_against, matches_played, coalesce(goal_diff, 0) AS goal_diff, wins,
           coalesce(win_rate, 0.0) AS win_rate, coalesce(confederation, 'OTHER') AS confederation,
           coalesce(appearances, 0) AS appearances, coalesce(pl, gm.g) AS players_listed, is_finalist
    FROM f1 CROSS JOIN gm
    )
),
k AS (SELECT count(*) AS n, count(DISTINCT is_finalist) AS classes FROM mt)
SELECT is_finalist, count(*) AS n_rows, max(k.n) / (max(k.classes) * count(*)) AS weight
FROM mt CROSS JOIN k GROUP BY is_finalist
