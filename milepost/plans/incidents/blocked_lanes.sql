WITH travelling AS (
  SELECT *, time_s - (time_s % 60 + 60) % 60 AS minute_start
  FROM position_reports
  WHERE lane BETWEEN 1 AND 3 AND COLUMNS(*) IS NOT NULL
), standing AS (
  SELECT xway, dir, seg, lane, minute_start, vid
  FROM travelling
  GROUP BY xway, dir, seg, lane, minute_start, vid
  HAVING count(DISTINCT time_s) >= 2 AND bool_and(speed = 0)
), blocked AS (
  SELECT * FROM standing
  QUALIFY count(*) OVER (PARTITION BY xway, dir, seg, lane, minute_start) >= 2
), runs AS (
  SELECT *, minute_start - 60 * dense_rank() OVER place AS run
  FROM blocked
  WINDOW place AS (PARTITION BY xway, dir, seg, lane ORDER BY minute_start)
)
SELECT xway, dir, seg, lane, min(minute_start) AS start_time, max(minute_start) + 60 AS end_time,
  count(DISTINCT vid) AS n_vehicles
FROM runs
GROUP BY xway, dir, seg, lane, run
