WITH gaps AS (
  SELECT *, time_s - lag(time_s) OVER (PARTITION BY xway, vid ORDER BY time_s) AS gap
  FROM position_reports
  WHERE COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > 120) OVER (PARTITION BY xway, vid ORDER BY time_s) AS stay
  FROM gaps
)
SELECT xway, vid, min(time_s) AS start_time, max(time_s) AS end_time, count(*) AS n_reports,
  max(speed) AS top_speed
FROM numbered
GROUP BY xway, vid, stay
