WITH periods AS (
  SELECT xway, start, count(*) AS n_reports
  FROM (
    SELECT xway, time_s - (time_s % 60 + 60) % 60 - unnest(range(0, 3600, 60)) AS start
    FROM position_reports
    WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
  )
  GROUP BY ALL
)
SELECT xway, first(start ORDER BY n_reports DESC, start) AS peak_start,
  max(n_reports) AS peak_reports, max(n_reports) FILTER (start % 3600 = 0) AS clock_hour_reports
FROM periods
GROUP BY xway
