WITH averages AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT vid, count(*) AS n_offences,
  count(DISTINCT window_start - (window_start % 3600 + 3600) % 3600) AS n_hours,
  count(DISTINCT xway) AS n_xways, max(avg_speed) AS top_speed,
  min(window_start) AS first_window, max(window_start) AS last_window
FROM averages
WHERE avg_speed > 45
GROUP BY vid
HAVING n_hours > 1 OR n_xways > 1
