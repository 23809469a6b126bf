WITH kept AS (
  SELECT *, time_s - (time_s % 30 + 30) % 30 AS window_start
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
), reached AS (
  SELECT delivery, max(window_start) AS window_start FROM kept GROUP BY delivery
), in_time AS (
  SELECT * FROM kept
  WHERE NOT EXISTS (
    FROM reached
    WHERE reached.delivery < kept.delivery AND reached.window_start > kept.window_start
  )
)
SELECT window_start, delivery, count(*) AS n_reports FROM in_time GROUP BY ALL
