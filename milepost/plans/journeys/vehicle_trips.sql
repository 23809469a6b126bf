WITH steps AS (
  SELECT *,
    time_s - lag(time_s) OVER track AS seconds,
    lag(dir) OVER track AS previous_dir,
    lag(lane) OVER track AS previous_lane
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'lane', 'dir', 'seg']) IS NOT NULL
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
), numbered AS (
  SELECT *,
    count(*) FILTER (
      seconds IS NULL OR seconds > 120 OR dir <> previous_dir OR (previous_lane = 4 AND lane <> 4)
    ) OVER (PARTITION BY xway, vid ORDER BY time_s, report_id) AS trip_no
  FROM steps
)
SELECT xway, vid, trip_no, dir, min(time_s) AS start_time, max(time_s) AS end_time,
  first(seg ORDER BY time_s, report_id) AS first_seg,
  last(seg ORDER BY time_s, report_id) AS last_seg,
  last(lane ORDER BY time_s, report_id) = 4 AS exited,
  count(*) AS n_reports, (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM numbered
GROUP BY ALL
