SELECT delivery, xway, count(*) AS n_rows,
  count(*) FILTER (list_count([time_s, vid, speed, xway, lane, dir, seg]) < 7) AS n_incomplete,
  count(*) FILTER (
    speed NOT BETWEEN 0 AND 100 OR lane NOT BETWEEN 0 AND 4
    OR dir NOT BETWEEN 0 AND 1 OR seg NOT BETWEEN 0 AND 99
  ) AS n_out_of_range,
  count(*) - count(DISTINCT report_id) AS n_repeated,
  count(DISTINCT report_id) FILTER (vid IS NOT NULL AND time_s IS NOT NULL)
    - count(DISTINCT (vid, time_s)) FILTER (vid IS NOT NULL AND time_s IS NOT NULL) AS n_resent
FROM position_reports
GROUP BY delivery, xway
