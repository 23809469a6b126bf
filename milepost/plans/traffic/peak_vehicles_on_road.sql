WITH seconds AS (
  SELECT xway, second, count(DISTINCT vid) AS vehicles
  FROM (
    SELECT xway, vid, time_s + unnest(range(60)) AS second
    FROM position_reports
    WHERE COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
  )
  GROUP BY ALL
)
SELECT xway, max(vehicles) AS peak_vehicles,
  first(second ORDER BY vehicles DESC, second) AS peak_time,
  sum(vehicles)::BIGINT AS vehicle_seconds
FROM seconds
GROUP BY xway
