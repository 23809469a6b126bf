WITH readings AS (
  SELECT DISTINCT report_id, xway, vid, time_s,
    CASE WHEN speed IS NOT NULL THEN {'t': time_s, 'speed': speed::DOUBLE} END AS reading
  FROM position_reports
  WHERE COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
), nearest AS (
  SELECT *,
    lag(reading IGNORE NULLS) OVER track AS earlier,
    lead(reading IGNORE NULLS) OVER track AS later
  FROM readings
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
), near AS (
  SELECT *,
    CASE WHEN time_s - earlier.t <= 120 THEN earlier.speed END AS a,
    CASE WHEN later.t - time_s <= 120 THEN later.speed END AS b
  FROM nearest
  WHERE reading IS NULL
)
SELECT report_id, xway, vid, time_s, list_count([a, b])::INTEGER AS n_neighbours,
  CASE
    WHEN a IS NULL OR b IS NULL THEN coalesce(a, b)
    WHEN earlier.t = later.t THEN (a + b) / 2
    ELSE a + (b - a) * (time_s - earlier.t) / (later.t - earlier.t)
  END AS filled_speed
FROM near
