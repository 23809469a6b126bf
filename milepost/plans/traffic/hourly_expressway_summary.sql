WITH reports AS (
  SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start
  FROM position_reports
  WHERE time_s IS NOT NULL AND xway IS NOT NULL
), volumes AS (
  SELECT xway, hour_start, count(*) AS n_reports, count(*) FILTER (lane = 4) AS n_exit_reports
  FROM reports
  GROUP BY ALL
), offences AS (
  SELECT xway, hour_start, vid
  FROM reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60 AND vid IS NOT NULL AND speed IS NOT NULL
  GROUP BY xway, hour_start, vid, time_s - (time_s % 30 + 30) % 30
  HAVING sum(speed) // count(*) > 45
), speeders AS (
  SELECT xway, hour_start, count(DISTINCT vid) AS n_speeders FROM offences GROUP BY ALL
), fastest AS (
  SELECT xway, hour_start, vid, (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM reports
  WHERE seg = 47 AND vid IS NOT NULL AND speed IS NOT NULL
  GROUP BY xway, hour_start, vid
  QUALIFY row_number() OVER (PARTITION BY xway, hour_start ORDER BY avg_speed DESC, vid) = 1
)
SELECT volumes.*, coalesce(n_speeders, 0) AS n_speeders,
  vid AS fastest_vid, avg_speed AS fastest_speed
FROM volumes
LEFT JOIN speeders USING (xway, hour_start)
LEFT JOIN fastest USING (xway, hour_start)
