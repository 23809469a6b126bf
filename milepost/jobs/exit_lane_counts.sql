WITH decoded AS (
  SELECT
    TRY_CAST(f[1] AS BIGINT) AS time_s,
    TRY_CAST(f[4] AS INTEGER) AS xway,
    TRY_CAST(f[5] AS INTEGER) AS lane
  FROM (
    SELECT *, [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN string_split(line, ',')] AS f
    FROM report_lines
  )
), kept AS (
  SELECT *, time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS window_start
  FROM decoded
  WHERE COLUMNS(*) IS NOT NULL AND lane = 4
)
SELECT min(time_s) AS first_time, xway, lane, count(*)::INTEGER AS n_reports
FROM kept
GROUP BY window_start, xway, lane
