WITH kept AS (
  SELECT *, time_s - (time_s % 30 + 30) % 30 + 30 AS window_end
  FROM position_reports
  WHERE dir = 0 AND seg BETWEEN 45 AND 60
    AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
), clock AS (
  SELECT delivery,
    max(max(time_s)) OVER (
      ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stream_time
  FROM kept
  GROUP BY delivery
)
SELECT DISTINCT report_id, delivery, xway, vid, time_s, window_end, stream_time
FROM kept JOIN clock USING (delivery)
WHERE stream_time >= window_end
