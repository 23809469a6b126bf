WITH ramps AS (
  SELECT xway, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start, dir, seg,
    count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles
  FROM position_reports
  WHERE lane = 4 AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY xway, hour_start ORDER BY n_vehicles DESC))::INTEGER AS place
FROM ramps
