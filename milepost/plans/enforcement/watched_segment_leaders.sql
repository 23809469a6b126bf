WITH averages AS (
  SELECT seg, xway, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start, vid,
    (sum(speed) // count(speed))::INTEGER AS avg_speed, count(*) AS n_reports
  FROM position_reports SEMI JOIN watched_segments USING (seg)
  WHERE COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT seg, xway, hour_start, (row_number() OVER race)::INTEGER AS place, vid, avg_speed, n_reports
FROM averages
WINDOW race AS (PARTITION BY seg, xway, hour_start ORDER BY avg_speed DESC, vid)
QUALIFY place <= 3
