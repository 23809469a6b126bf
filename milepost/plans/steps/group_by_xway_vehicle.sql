SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, vid,
  min(time_s) AS first_time, count(*) AS n_reports
FROM position_reports
WHERE COLUMNS(['time_s', 'xway', 'vid']) IS NOT NULL
GROUP BY ALL
