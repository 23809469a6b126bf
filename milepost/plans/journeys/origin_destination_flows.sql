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
), complete AS (
  SELECT xway, dir,
    first(seg ORDER BY time_s, report_id) AS entry_seg,
    last(seg ORDER BY time_s, report_id) AS exit_seg,
    max(time_s) - min(time_s) AS duration
  FROM numbered
  GROUP BY xway, vid, trip_no, dir
  HAVING first(lane ORDER BY time_s, report_id) = 0 AND last(lane ORDER BY time_s, report_id) = 4
)
SELECT xway, dir, entry_seg, exit_seg, count(*) AS n_trips, min(duration) AS min_seconds,
  max(duration) AS max_seconds, avg(duration) AS mean_seconds
FROM complete
GROUP BY ALL
