SELECT time_s, vid, speed, xway, lane, dir, seg FROM position_reports WHERE COLUMNS(*) IS NOT NULL
