WITH zones AS (
  SELECT * FROM speed_zones WHERE COLUMNS(*) IS NOT NULL AND window_seconds > 0
), measurements AS (
  SELECT zone_id, sum(speed) // count(*) > speed_limit AS offence
  FROM position_reports JOIN zones ON seg BETWEEN start_segment AND end_segment
  WHERE dir = 0 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY zone_id, speed_limit, xway, vid,
    time_s - (time_s % window_seconds + window_seconds) % window_seconds
), counted AS (
  SELECT speed_zones.*, count(offence) AS n_measurements, count(*) FILTER (offence) AS n_offences
  FROM speed_zones LEFT JOIN measurements USING (zone_id)
  GROUP BY ALL
)
SELECT zone_id,
  CASE
    WHEN list_count([speed_limit, window_seconds, start_segment, end_segment]) < 4
      THEN 'missing_setting'
    WHEN window_seconds <= 0 THEN 'window_not_positive'
    WHEN start_segment > end_segment THEN 'reversed_range'
    WHEN row_number() OVER twins > 1 THEN 'duplicate'
    WHEN n_measurements = 0 THEN 'no_traffic'
    WHEN n_offences = 0 THEN 'catches_nobody'
    ELSE 'active'
  END AS status,
  n_measurements, n_offences
FROM counted
WINDOW twins AS (
  PARTITION BY speed_limit, window_seconds, start_segment, end_segment ORDER BY zone_id
)
