WITH steps AS (
  SELECT *,
    time_s - lag(time_s) OVER track AS seconds,
    lag(seg) OVER track AS previous_seg
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE dir = 0 AND seg IN (45, 60) AND COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
)
SELECT xway, vid, time_s - seconds AS start_time, time_s AS end_time, seconds AS travel_seconds,
  (14 * 3600 // seconds)::INTEGER AS section_speed
FROM steps
WHERE previous_seg = 45 AND seg = 60 AND seconds BETWEEN 1 AND 3600
