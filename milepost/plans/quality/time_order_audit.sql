WITH lags AS (
  SELECT xway, max(time_s) OVER (ORDER BY report_id) - time_s AS lag
  FROM (SELECT DISTINCT * FROM position_reports WHERE time_s IS NOT NULL)
)
SELECT xway, count(*) AS n_reports, count(*) FILTER (lag > 0) AS n_out_of_order,
  max(lag) AS max_lag, sum(lag)::BIGINT AS total_lag
FROM lags
GROUP BY xway
