WITH timed AS (
  SELECT delivery, time_s FROM position_reports WHERE time_s IS NOT NULL
), clock AS (
  SELECT delivery,
    max(max(time_s)) OVER (
      ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stream_time
  FROM timed
  GROUP BY delivery
), choices AS (
  SELECT size, unnest([0, 30, 120, 600, 1800, 3600]) AS grace
  FROM (SELECT unnest([30, 3600]) AS size)
), judged AS (
  SELECT size, grace, time_s, time_s - (time_s % size + size) % size + size AS window_end,
    stream_time >= window_end + grace AS lost
  FROM choices LEFT JOIN (FROM timed JOIN clock USING (delivery)) ON true
)
SELECT size AS window_seconds, grace AS grace_seconds, count(time_s) AS n_reports,
  count(*) FILTER (lost) AS n_lost, count(DISTINCT window_end) FILTER (lost) AS n_windows_hit
FROM judged
GROUP BY ALL
