WITH RECURSIVE slow AS (
  SELECT *, row_number() OVER (ORDER BY xway, dir, seg, window_start) AS cell
  FROM (
    SELECT xway, dir, seg, time_s - (time_s % 300 + 300) % 300 AS window_start,
      count(*) AS n_reports
    FROM position_reports
    WHERE lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100
      AND COLUMNS(['time_s', 'xway', 'dir', 'seg']) IS NOT NULL
    GROUP BY ALL
    HAVING avg(speed) < 30
  )
), touching AS (
  SELECT a.cell, b.cell AS other
  FROM slow AS a JOIN slow AS b USING (xway, dir)
  WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.window_start - b.window_start) <= 300
), reachable AS (
  SELECT cell, cell AS origin FROM slow
  UNION
  SELECT other, origin FROM reachable JOIN touching USING (cell) WHERE origin < other
)
SELECT xway, dir, min(window_start) AS start_time,
  first(seg ORDER BY window_start, seg) AS start_seg, max(window_start) + 300 AS end_time,
  min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells, sum(n_reports)::BIGINT AS n_reports
FROM slow JOIN (SELECT cell, min(origin) AS jam FROM reachable GROUP BY cell) USING (cell)
GROUP BY xway, dir, jam
