SELECT DISTINCT time_s, vid, speed, xway, lane, dir, seg
FROM position_reports
WHERE time_s IS NOT NULL AND vid IS NOT NULL
