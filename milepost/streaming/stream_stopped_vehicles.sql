WITH readings AS (
  SELECT * FROM position_reports
  WHERE COLUMNS(*) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY xway, vid, time_s ORDER BY report_id DESC) = 1
), marked AS (
  SELECT *,
    lag([speed, dir, seg, lane]) OVER track = [0, dir, seg, lane]
      AND time_s - lag(time_s) OVER track <= 120 AS continues
  FROM readings
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s)
), standing AS (
  SELECT *,
    count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY xway, vid ORDER BY time_s) AS stop
  FROM marked
  WHERE speed = 0
)
SELECT xway, vid, min(time_s) AS start_time, list(time_s ORDER BY time_s)[4] AS alert_time,
  max(time_s) AS end_time, dir, seg, lane, count(*) AS n_reports
FROM standing
GROUP BY xway, vid, stop, dir, seg, lane
HAVING count(*) >= 4
