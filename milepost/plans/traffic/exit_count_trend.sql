WITH counts AS (
  SELECT xway, time_s - (time_s % 300 + 300) % 300 AS window_start,
    count(*) FILTER (lane = 4) AS n_exits
  FROM position_reports
  WHERE time_s IS NOT NULL AND xway IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT xway, window_start, coalesce(n_exits, 0) AS n_exits
  FROM (
    SELECT xway, unnest((SELECT list(DISTINCT window_start) FROM counts)) AS window_start
    FROM (SELECT DISTINCT xway FROM counts)
  )
  LEFT JOIN counts USING (xway, window_start)
)
SELECT grid.*, grid.n_exits - earlier.n_exits AS delta,
  (sum(grid.n_exits) OVER so_far)::BIGINT AS running_exits
FROM grid
LEFT JOIN grid AS earlier
  ON earlier.xway = grid.xway AND earlier.window_start = grid.window_start - 300
WINDOW so_far AS (PARTITION BY grid.xway ORDER BY grid.window_start)
