WITH kept AS (
  SELECT *, time_s - (time_s % 3600 + 3600) % 3600 AS hour_start
  FROM position_reports
  WHERE lane = 4 AND time_s IS NOT NULL AND xway IS NOT NULL
), clock AS (
  SELECT delivery,
    max(max(time_s)) OVER (
      ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stream_time
  FROM kept
  GROUP BY delivery
)
SELECT hour_start, xway, min(time_s) AS first_time, count(*) AS n_reports
FROM kept JOIN clock USING (delivery)
WHERE (stream_time IS NULL OR stream_time < hour_start + 3600 + 600)
  AND (SELECT max(time_s) FROM kept) >= hour_start + 3600 + 600
GROUP BY ALL
