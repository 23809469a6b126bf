SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, vid,
  sum(speed)::BIGINT AS speed_sum, count(*) AS n_reports,
  (sum(speed) // count(speed))::INTEGER AS avg_speed
FROM position_reports
WHERE COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
GROUP BY ALL
