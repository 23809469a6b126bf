WITH reports AS (
  SELECT *, time_s - (time_s % 30 + 30) % 30 AS window_start,
    dir = 0 AND seg BETWEEN 45 AND 60 AND speed IS NOT NULL AS eligible
  FROM position_reports
  WHERE COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL
), on_time AS (
  SELECT * FROM reports
  WHERE eligible
  QUALIFY window_start >= coalesce(max(window_start) OVER (
    ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), window_start)
), live AS (
  SELECT window_start, xway, vid, (sum(speed) // count(*))::INTEGER AS live_speed
  FROM on_time
  GROUP BY ALL
), newest AS (
  SELECT * FROM reports
  QUALIFY row_number() OVER (PARTITION BY xway, vid, time_s ORDER BY report_id DESC) = 1
), settled AS (
  SELECT window_start, xway, vid, (sum(speed) // count(*))::INTEGER AS settled_speed
  FROM newest
  WHERE eligible
  GROUP BY ALL
)
SELECT window_start, xway, vid, live_speed, settled_speed,
  CASE WHEN live_speed > 45 AND settled_speed > 45 THEN 'revise'
    WHEN live_speed > 45 THEN 'withdraw' ELSE 'add' END AS action
FROM live FULL JOIN settled USING (window_start, xway, vid)
WHERE greatest(live_speed, settled_speed) > 45 AND live_speed IS DISTINCT FROM settled_speed
