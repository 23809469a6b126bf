WITH moves AS (
  SELECT vid, xway <> lag(xway) OVER by_id OR abs(seg::BIGINT - lag(seg) OVER by_id) > 2 AS impossible
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  WINDOW by_id AS (PARTITION BY vid ORDER BY time_s, report_id)
  QUALIFY time_s - lag(time_s) OVER by_id <= 45
), shared AS (
  SELECT vid FROM moves GROUP BY vid
  HAVING count_if(impossible) >= 5 AND count_if(impossible) * 10 >= count(*)
), pauses AS (
  SELECT xway, vid, time_s - lag(time_s) OVER (PARTITION BY xway, vid ORDER BY time_s) AS pause
  FROM position_reports
  WHERE COLUMNS(['time_s', 'vid', 'xway']) IS NOT NULL AND vid NOT IN (FROM shared)
  QUALIFY pause BETWEEN 1 AND 120
), rhythms AS (
  SELECT xway, vid, pause AS rhythm
  FROM pauses
  GROUP BY xway, vid, pause
  QUALIFY row_number() OVER (PARTITION BY xway, vid ORDER BY count(*) DESC, pause DESC) = 1
)
SELECT xway, count(*) AS n_received,
  sum(greatest(floor(pause / rhythm + 0.5) - 1, 0))::BIGINT AS n_lost,
  n_lost / (n_received + n_lost) AS loss_rate
FROM pauses JOIN rhythms USING (xway, vid)
GROUP BY xway
