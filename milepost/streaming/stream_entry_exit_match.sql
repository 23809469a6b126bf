WITH kept AS (
  SELECT * FROM position_reports
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
)
SELECT a.report_id, a.xway, a.vid, a.time_s AS entry_time, a.seg AS entry_seg,
  b.time_s AS exit_time, b.seg AS exit_seg
FROM (FROM kept WHERE lane = 0) AS a
LEFT JOIN (FROM kept WHERE lane = 4) AS b
  ON b.xway = a.xway AND b.vid = a.vid AND b.dir = a.dir
  AND b.time_s BETWEEN a.time_s + 1 AND a.time_s + 3600
QUALIFY row_number() OVER (PARTITION BY a.report_id ORDER BY b.time_s, b.report_id) = 1
