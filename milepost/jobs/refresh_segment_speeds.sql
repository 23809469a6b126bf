SELECT time_s - (time_s % 3600 + 3600) % 3600 AS hour_start, xway, seg, vid,
  count(*) AS n_reports,
  (sum(speed) // count(speed))::INTEGER AS avg_speed,
  (sum(speed) FILTER (delivery < 5) // count(*) FILTER (delivery < 5))::INTEGER AS old_avg_speed,
  CASE
    WHEN min(delivery) >= 5 THEN 'inserted'
    WHEN max(delivery) < 5 THEN 'untouched'
    ELSE 'updated'
  END AS outcome
FROM position_reports
WHERE COLUMNS(['time_s', 'vid', 'speed', 'xway', 'seg']) IS NOT NULL
GROUP BY ALL
