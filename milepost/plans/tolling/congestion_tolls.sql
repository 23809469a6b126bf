WITH travelling AS (
  SELECT *, time_s - (time_s % 60 + 60) % 60 AS minute_start
  FROM position_reports
  WHERE lane BETWEEN 1 AND 3 AND COLUMNS(*) IS NOT NULL
), standing AS (
  SELECT xway, dir, seg, lane, minute_start, vid
  FROM travelling
  GROUP BY xway, dir, seg, lane, minute_start, vid
  HAVING count(DISTINCT time_s) >= 2 AND bool_and(speed = 0)
), blocked AS (
  SELECT * FROM standing
  QUALIFY count(*) OVER (PARTITION BY xway, dir, seg, lane, minute_start) >= 2
), minutes AS (
  SELECT xway, dir, seg, time_s - (time_s % 60 + 60) % 60 AS start,
    count(DISTINCT vid) AS n_vehicles, sum(speed) AS speed_sum, count(*) AS n_reports
  FROM position_reports
  WHERE lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100
    AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY ALL
), tolls AS (
  SELECT xway, dir, seg, m.start + 60 AS minute_start, m.n_vehicles,
    sum(recent.speed_sum) / sum(recent.n_reports) AS recent_speed,
    2 * (m.n_vehicles - 3) * (m.n_vehicles - 3) AS toll
  FROM minutes AS m JOIN minutes AS recent USING (xway, dir, seg)
  WHERE m.n_vehicles > 3 AND recent.start BETWEEN m.start - 240 AND m.start
    AND NOT EXISTS (
      FROM blocked AS b
      WHERE b.xway = m.xway AND b.dir = m.dir AND b.minute_start = m.start
        AND (b.seg::BIGINT - m.seg) * CASE m.dir WHEN 0 THEN 1 WHEN 1 THEN -1 END BETWEEN 0 AND 4
    )
  GROUP BY ALL
  HAVING recent_speed < 40
)
SELECT * FROM tolls
