-- Every point with the prediction of its series' least-squares line.
WITH p AS (
    SELECT * FROM line_points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
),
f AS (
    SELECT series_id,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
    FROM p GROUP BY series_id
)
SELECT l.series_id, l.point_no, l.x, l.y,
       CASE WHEN isfinite(l.x) THEN f.slope * l.x + f.intercept END AS y_pred
FROM line_points l LEFT JOIN f ON f.series_id = l.series_id
