WITH averages AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
), offences AS (
  SELECT *,
    window_start - 30 * row_number() OVER (PARTITION BY xway, vid ORDER BY window_start) AS streak
  FROM averages
  WHERE avg_speed > 45
)
SELECT xway, vid, min(window_start) AS start_time, max(window_start) + 30 AS end_time,
  count(*) AS n_windows, max(avg_speed) AS top_speed
FROM offences
GROUP BY xway, vid, streak
