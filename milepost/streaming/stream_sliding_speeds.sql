SELECT xway, dir, seg, window_start, count(*) AS n_reports,
  (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM (
  SELECT *, time_s - (time_s % 60 + 60) % 60 - unnest(range(0, 300, 60)) AS window_start
  FROM position_reports SEMI JOIN watched_segments USING (seg)
  WHERE COLUMNS(['time_s', 'speed', 'xway', 'dir']) IS NOT NULL
)
GROUP BY ALL
