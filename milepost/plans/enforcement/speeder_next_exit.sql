WITH averages AS (
  SELECT time_s - (time_s % 30 + 30) % 30 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
), exits AS (
  SELECT * FROM position_reports WHERE lane = 4 AND seg IS NOT NULL
)
SELECT window_start, a.xway, a.vid, avg_speed, first_time, e.time_s AS exit_time, e.seg AS exit_seg
FROM averages AS a
LEFT JOIN exits AS e
  ON e.xway = a.xway AND e.vid = a.vid AND e.time_s BETWEEN first_time AND first_time + 1800
WHERE avg_speed > 45
QUALIFY row_number() OVER (
  PARTITION BY window_start, a.xway, a.vid ORDER BY e.time_s, e.report_id
) = 1
