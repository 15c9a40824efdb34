SELECT competition, year, count(*) AS n_rows,
       quantile_cont(lag, 0.5) AS median_lag_s, quantile_cont(lag, 0.95) AS p95_lag_s,
       avg(CASE WHEN lag > 30 * 86400 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT competition, year, (epoch_us(loaded_at) - epoch_us(played_at)) / 1e6 AS lag FROM match_records)
GROUP BY competition, year
