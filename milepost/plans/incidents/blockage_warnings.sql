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
), approaches AS (
  SELECT t.xway, t.dir, t.vid, t.minute_start, b.seg AS blocked_seg,
    (b.seg::BIGINT - t.seg) * CASE t.dir WHEN 0 THEN 1 WHEN 1 THEN -1 END AS distance
  FROM travelling AS t
  JOIN (SELECT DISTINCT xway, dir, seg, minute_start FROM blocked) AS b
    ON b.xway = t.xway AND b.dir = t.dir AND b.minute_start = t.minute_start - 60
  WHERE t.speed > 0
)
SELECT xway, dir, vid, minute_start, min(distance)::INTEGER AS segments_ahead,
  first(blocked_seg ORDER BY distance, blocked_seg) AS blocked_seg
FROM approaches
WHERE distance BETWEEN 0 AND 4
GROUP BY ALL
