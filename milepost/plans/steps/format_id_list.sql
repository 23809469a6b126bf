WITH speeders AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid
  FROM position_reports
  WHERE seg = 47 AND dir = 0 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY window_start, xway, vid
  HAVING sum(speed) // count(speed) > 45
)
SELECT window_start, xway, '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) || ' ]' AS vids
FROM speeders
GROUP BY ALL
