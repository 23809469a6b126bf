WITH zones AS (
  SELECT * FROM speed_zones WHERE COLUMNS(*) IS NOT NULL AND window_seconds > 0
), speeders AS (
  SELECT zone_id, xway, vid, min(time_s) AS first_time,
    time_s - (time_s % window_seconds + window_seconds) % window_seconds AS window_start
  FROM position_reports JOIN zones ON seg BETWEEN start_segment AND end_segment
  WHERE dir = 0 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY zone_id, speed_limit, xway, vid, window_start
  HAVING sum(speed) // count(*) > speed_limit
)
SELECT zone_id, xway, window_start, min(first_time) AS first_time, count(*) AS n_vehicles,
  '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM speeders
GROUP BY ALL
