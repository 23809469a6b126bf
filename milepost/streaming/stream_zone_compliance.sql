WITH zones AS (
  SELECT * FROM speed_zones WHERE COLUMNS(*) IS NOT NULL AND window_seconds > 0
)
SELECT zone_id, xway, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start, count(*) AS n_reports,
  count(*) FILTER (speed > speed_limit) AS n_over, max(speed) AS top_speed
FROM position_reports JOIN zones ON seg BETWEEN start_segment AND end_segment
WHERE dir = 0 AND COLUMNS(['time_s', 'speed', 'xway']) IS NOT NULL
GROUP BY ALL
