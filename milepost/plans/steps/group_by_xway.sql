SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway,
  min(time_s) AS first_time, count(*) AS n_reports
FROM position_reports
WHERE time_s IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
