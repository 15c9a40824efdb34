-- Final table of every group of every edition.
WITH cur AS (
    SELECT * FROM match_records
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1
), played AS (
    SELECT edition_id, lower(regexp_replace(stage, '^\s+|\s+$', '', 'g')) AS group_name,
           lower(regexp_replace(regexp_replace(home_team_name, '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS home,
           lower(regexp_replace(regexp_replace(away_team_name, '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS away,
           home_team_goals AS hg, away_team_goals AS ag
    FROM cur
    WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
), sides AS (
    SELECT edition_id, group_name, home AS team, hg AS gf, ag AS ga FROM played WHERE group_name LIKE 'group %' AND home <> away
    UNION ALL
    SELECT edition_id, group_name, away, ag, hg FROM played WHERE group_name LIKE 'group %' AND home <> away
), totals AS (
    SELECT edition_id, group_name, team, count(*) AS played,
           count(*) FILTER (gf > ga) AS won, count(*) FILTER (gf = ga) AS drawn, count(*) FILTER (gf < ga) AS lost,
           sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
           (3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga))::BIGINT AS points
    FROM sides GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY edition_id, group_name
                       ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::INT AS position
FROM totals
