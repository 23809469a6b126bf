SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, time_s, report_id, vid, lane
FROM position_reports
WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY time_s, report_id) = 1
