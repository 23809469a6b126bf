SELECT xway, vid, time_s, report_id, min(report_id) OVER report AS first_report_id,
  speed, lane, dir, seg
FROM position_reports
WHERE COLUMNS(['xway', 'vid', 'time_s']) IS NOT NULL
WINDOW report AS (PARTITION BY xway, vid, time_s)
QUALIFY row_number() OVER (report ORDER BY report_id DESC) = 1
