WITH cells AS (
  SELECT xway, dir, count(DISTINCT vid) AS density, sum(speed) / count(*) AS speed
  FROM position_reports
  WHERE lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100
    AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY xway, dir, seg, time_s - (time_s % 60 + 60) % 60
)
SELECT xway, dir, count(*) AS n_cells,
  CASE WHEN min(density) < max(density) THEN regr_slope(speed, density) END AS slope,
  CASE WHEN min(density) < max(density) THEN regr_intercept(speed, density) END AS intercept,
  CASE WHEN min(density) < max(density) AND min(speed) < max(speed)
    THEN regr_r2(speed, density)
  END AS r_squared
FROM cells
GROUP BY xway, dir
