WITH speeds AS (
  SELECT xway, dir, seg, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start,
    count(*) AS n_reports, list(speed ORDER BY speed) AS ascending
  FROM position_reports
  WHERE speed BETWEEN 0 AND 100 AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY ALL
)
SELECT * EXCLUDE (ascending),
  ascending[(n_reports * 50 + 99) // 100] AS p50,
  ascending[(n_reports * 85 + 99) // 100] AS p85,
  ascending[(n_reports * 95 + 99) // 100] AS p95
FROM speeds
