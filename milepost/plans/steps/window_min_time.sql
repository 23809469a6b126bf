WITH averages AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT window_start, xway, min(first_time) AS first_time
FROM averages
WHERE avg_speed > 45
GROUP BY ALL
