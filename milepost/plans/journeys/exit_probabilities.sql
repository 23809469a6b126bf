WITH RECURSIVE steps AS (
  SELECT xway, dir, seg, lane,
    lead(seg) OVER track AS next_seg,
    lead(lane) OVER track AS next_lane,
    lead(dir) OVER track = dir AND lead(time_s) OVER track - time_s BETWEEN 1 AND 45 AS moves
  FROM (SELECT DISTINCT * FROM position_reports)
  WHERE COLUMNS(['time_s', 'vid', 'xway', 'lane', 'dir', 'seg']) IS NOT NULL
  WINDOW track AS (PARTITION BY xway, vid ORDER BY time_s, report_id)
), chances AS (
  SELECT xway, dir, seg, lane, 0 AS step, count(*) FILTER (moves) AS n_moves,
    (lane = 4)::DOUBLE AS chance
  FROM steps
  GROUP BY xway, dir, seg, lane
  UNION ALL
  SELECT s.xway, s.dir, s.seg, s.lane, step + 1, count(*) FILTER (moves),
    CASE WHEN s.lane = 4 THEN 1 ELSE coalesce(avg(chance) FILTER (moves), 0) END
  FROM steps AS s
  JOIN chances AS c
    ON c.xway = s.xway AND c.dir = s.dir
    AND c.seg = if(moves, next_seg, s.seg) AND c.lane = if(moves, next_lane, s.lane)
  WHERE step < 10
  GROUP BY s.xway, s.dir, s.seg, s.lane, step
)
SELECT xway, dir, seg, lane, n_moves, chance AS exit_probability FROM chances WHERE step = 10
