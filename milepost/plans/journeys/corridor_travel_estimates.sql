WITH RECURSIVE paces AS (
  SELECT xway, seg, time_s - (time_s % 300 + 300) % 300 AS window_start,
    greatest((sum(speed) // count(speed))::INTEGER, 5) AS pace
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60 AND lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100
    AND time_s IS NOT NULL AND xway IS NOT NULL
  GROUP BY ALL
), drives AS (
  SELECT DISTINCT xway, window_start AS departure, 45 AS seg, window_start AS clock, 0 AS n_assumed
  FROM paces
  UNION ALL
  SELECT d.xway, departure, d.seg + 1, clock + 3600 // coalesce(pace, 45),
    n_assumed + (pace IS NULL)::INTEGER
  FROM drives AS d
  LEFT JOIN paces AS p
    ON p.xway = d.xway AND p.seg = d.seg AND p.window_start = clock - (clock % 300 + 300) % 300
  WHERE d.seg <= 60
)
SELECT xway, departure, clock - departure AS travel_seconds, n_assumed FROM drives WHERE seg = 61
