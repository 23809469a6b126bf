WITH vehicles AS (
  SELECT xway, dir, seg, time_s - (time_s % 900 + 900) % 900 AS window_start, vid,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM position_reports
  WHERE lane BETWEEN 1 AND 3 AND speed BETWEEN 0 AND 100
    AND COLUMNS(['time_s', 'vid', 'xway', 'dir', 'seg']) IS NOT NULL
  GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_peers, avg(avg_speed) OVER peers AS peer_speed
FROM vehicles
WINDOW peers AS (
  PARTITION BY xway, dir, seg, window_start
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY n_peers >= 2 AND abs(avg_speed - peer_speed) > 20
