WITH kept AS (
  SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
  FROM position_reports
  WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
), reached AS (
  SELECT delivery, max(window_start) AS window_start FROM kept GROUP BY delivery
), in_time AS (
  SELECT * FROM kept
  WHERE NOT EXISTS (
    FROM reached
    WHERE reached.delivery < kept.delivery AND reached.window_start > kept.window_start
  )
)
SELECT window_start, xway, min(time_s) AS first_time, count(*) AS n_reports
FROM in_time
WHERE window_start = (SELECT max(window_start) FROM kept)
GROUP BY ALL
