SELECT
  CASE grouping(xway, dir, hour_start)
    WHEN 0 THEN 'hour' WHEN 1 THEN 'direction' WHEN 3 THEN 'expressway' ELSE 'network'
  END AS grain,
  xway, dir, hour_start, count(*) AS n_reports, count(*) FILTER (lane = 4) AS n_exit_reports,
  count(DISTINCT vid) AS n_vehicles, (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM (SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start FROM position_reports)
WHERE COLUMNS(['time_s', 'xway', 'dir']) IS NOT NULL
GROUP BY ROLLUP (xway, dir, hour_start)
HAVING count(*) > 0
