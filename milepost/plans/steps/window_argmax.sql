WITH averages AS (
  SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE seg = 47 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT window_start, xway, first(vid ORDER BY avg_speed DESC, vid) AS vid,
  max(avg_speed) AS avg_speed, count(*) AS n_vehicles
FROM averages
GROUP BY window_start, xway
