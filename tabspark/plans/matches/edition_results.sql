-- Per edition: competition, year, matches, goals and the champion of its single final.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
),
e AS (
    SELECT edition_id, max(competition) AS competition, max(year) AS year, count(*) AS matches,
           CAST(sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0)) AS BIGINT) AS goals,
           count(*) FILTER (WHERE lower(regexp_replace(stage, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'final') AS n_finals
    FROM cur GROUP BY edition_id
),
f AS (
    SELECT edition_id,
           CASE WHEN home_team_goals > away_team_goals THEN home_team_name
                WHEN home_team_goals < away_team_goals THEN away_team_name
                WHEN starts_with(win_conditions, home_team_name || ' win on penalties') THEN home_team_name
                WHEN starts_with(win_conditions, away_team_name || ' win on penalties') THEN away_team_name
           END AS champion
    FROM cur
    WHERE lower(regexp_replace(stage, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'final'
)
SELECT e.edition_id, e.competition, e.year, e.matches, e.goals,
       CASE WHEN e.n_finals = 1 THEN f.champion END AS champion
FROM e LEFT JOIN f ON e.edition_id = f.edition_id AND e.n_finals = 1
