SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, count(*) AS n_reports
FROM position_reports
WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
GROUP BY ALL
