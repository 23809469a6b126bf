WITH steps AS (
  SELECT *,
    time_s - lag(time_s) OVER track AS seconds,
    lag(dir) OVER track AS previous_dir,
    lag(lane) OVER track AS previous_lane
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'lane', 'dir']) IS NOT NULL
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
)
SELECT xway, dir, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start, lane, count(*) AS n_reports,
  count(*) FILTER (
    dir = previous_dir AND lane <> previous_lane AND seconds BETWEEN 1 AND 45
  ) AS n_changes_in,
  count(*) / sum(count(*)) OVER (PARTITION BY xway, dir, hour_start) AS share,
  (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM steps
GROUP BY xway, dir, hour_start, lane
