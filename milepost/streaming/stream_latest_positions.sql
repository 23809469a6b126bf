SELECT vid, time_s, xway, dir, seg, lane, speed, coalesce(lane = 4, false) AS exited
FROM position_reports
WHERE COLUMNS(['time_s', 'vid', 'xway', 'seg']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time_s DESC, report_id DESC) = 1
