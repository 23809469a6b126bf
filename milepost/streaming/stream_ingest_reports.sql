WITH decoded AS (
  SELECT
    delivery,
    TRY_CAST(f[1] AS BIGINT) AS time_s,
    TRY_CAST(f[2] AS INTEGER) AS vid,
    TRY_CAST(f[3] AS INTEGER) AS speed,
    TRY_CAST(f[4] AS INTEGER) AS xway,
    TRY_CAST(f[5] AS INTEGER) AS lane,
    TRY_CAST(f[6] AS INTEGER) AS dir,
    TRY_CAST(f[7] AS INTEGER) AS seg
  FROM (
    SELECT *, [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN string_split(line, ',')] AS f
    FROM report_lines
  )
), judged AS (
  SELECT *, list_count([time_s, vid, speed, xway, lane, dir, seg]) = 7 AS loaded FROM decoded
)
SELECT delivery, count(*) FILTER (loaded) AS n_loaded, count(*) FILTER (NOT loaded) AS n_rejected,
  min(time_s) FILTER (loaded) AS min_time, max(time_s) FILTER (loaded) AS max_time
FROM judged
GROUP BY delivery
