SELECT xway, lag(time_s) OVER (PARTITION BY xway ORDER BY time_s) AS last_seen,
  time_s AS next_seen, next_seen - last_seen AS gap_seconds
FROM (SELECT DISTINCT xway, time_s FROM position_reports)
WHERE xway IS NOT NULL AND time_s IS NOT NULL
QUALIFY gap_seconds > 120
