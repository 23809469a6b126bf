WITH vehicles AS (
  SELECT xway, dir, seg, time_s - (time_s % 60 + 60) % 60 AS minute_start, vid,
    count(*) AS n_reports, avg(speed) AS own_speed
  FROM position_reports
  WHERE speed BETWEEN 0 AND 100 AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY ALL
)
SELECT xway, dir, seg, minute_start, sum(n_reports)::BIGINT AS n_reports, count(*) AS n_vehicles,
  avg(own_speed) AS mean_speed
FROM vehicles
GROUP BY ALL
