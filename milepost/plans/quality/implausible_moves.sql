WITH steps AS (
  SELECT *,
    time_s - lag(time_s) OVER track AS seconds,
    lag(xway) OVER track AS previous_xway,
    lag(dir) OVER track AS previous_dir,
    lag(seg) OVER track AS previous_seg
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  WINDOW track AS (PARTITION BY vid ORDER BY time_s, report_id)
), moves AS (
  SELECT vid,
    CASE
      WHEN xway <> previous_xway THEN 'switch'
      WHEN abs(seg::BIGINT - previous_seg) > 2 THEN 'jump'
      WHEN dir = 0 AND previous_dir = 0 AND seg < previous_seg THEN 'wrong way'
      WHEN dir = 1 AND previous_dir = 1 AND seg > previous_seg THEN 'wrong way'
    END AS kind
  FROM steps
  WHERE seconds <= 45
)
SELECT vid, count(*) AS n_moves,
  count(*) FILTER (kind = 'switch') AS n_road_switches,
  count(*) FILTER (kind = 'jump') AS n_jumps,
  count(*) FILTER (kind = 'wrong way') AS n_wrong_way
FROM moves
GROUP BY vid
HAVING count(kind) > 0
