SELECT time_s - (time_s % 3600 + 3600) % 3600 AS hour_start,
  concat_ws(',', time_s, vid, speed, xway, lane, dir, seg) AS line
FROM position_reports
WHERE COLUMNS(*) IS NOT NULL
