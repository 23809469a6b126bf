WITH moves AS (
  SELECT vid, xway <> lag(xway) OVER by_id OR abs(seg::BIGINT - lag(seg) OVER by_id) > 2 AS impossible
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  WINDOW by_id AS (PARTITION BY vid ORDER BY time_s, report_id)
  QUALIFY time_s - lag(time_s) OVER by_id <= 45
), shared AS (
  SELECT vid FROM moves GROUP BY vid
  HAVING count_if(impossible) >= 5 AND count_if(impossible) * 10 >= count(*)
), steps AS (
  SELECT *,
    time_s - lag(time_s) OVER track AS seconds,
    lag(dir) OVER track AS previous_dir,
    lag(seg) OVER track AS previous_seg,
    lag(speed) OVER track AS previous_speed
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg', 'speed']) IS NOT NULL
    AND vid NOT IN (FROM shared)
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
)
SELECT xway, vid, sum(seconds)::BIGINT AS n_seconds,
  sum((speed::BIGINT + previous_speed) * seconds) / 2 / n_seconds AS reported_speed,
  sum(if(dir = 0, 1, -1) * (seg::BIGINT - previous_seg)) * 3600 / n_seconds AS measured_speed
FROM steps
WHERE seconds BETWEEN 1 AND 45 AND dir = previous_dir AND dir IN (0, 1)
  AND abs(seg::BIGINT - previous_seg) <= 2
GROUP BY xway, vid
HAVING n_seconds >= 900 AND abs(reported_speed - measured_speed) > 15
