WITH kept AS (
  SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS window_start
  FROM position_reports
  WHERE seg = 47 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
), reached AS (
  SELECT delivery, max(window_start) AS window_start FROM kept GROUP BY delivery
), in_time AS (
  SELECT * FROM kept
  WHERE NOT EXISTS (
    FROM reached
    WHERE reached.delivery < kept.delivery AND reached.window_start > kept.window_start
  )
)
SELECT window_start, xway, vid, (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM in_time
GROUP BY window_start, xway, vid
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, vid) = 1
