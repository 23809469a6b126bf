WITH averages AS (
  SELECT time_s - (time_s % 3600 + 3600) % 3600 AS window_start, xway, vid,
    min(time_s) AS first_time, count(*) AS n_reports,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE seg = 47 AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
  GROUP BY ALL
)
SELECT 'averages' AS output_name, vid, xway, avg_speed FROM averages
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM averages
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, vid) = 1
