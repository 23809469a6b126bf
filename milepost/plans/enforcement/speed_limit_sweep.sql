WITH averages AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT xway, speed_limit, count(*) AS n_measurements,
  count(*) FILTER (avg_speed > speed_limit) AS n_over,
  count(DISTINCT vid) FILTER (avg_speed > speed_limit) AS n_vehicles_over
FROM (SELECT *, unnest(range(30, 101, 5))::INTEGER AS speed_limit FROM averages)
GROUP BY ALL
