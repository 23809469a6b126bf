WITH decoded AS (
  SELECT
    TRY_CAST(f[1] AS BIGINT) AS time_s,
    TRY_CAST(f[2] AS INTEGER) AS vid,
    TRY_CAST(f[3] AS INTEGER) AS speed,
    TRY_CAST(f[4] AS INTEGER) AS xway,
    TRY_CAST(f[7] AS INTEGER) AS seg
  FROM (
    SELECT *, [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN string_split(line, ',')] AS f
    FROM report_lines
  )
), kept AS (
  SELECT *, time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS window_start
  FROM decoded
  WHERE COLUMNS(*) IS NOT NULL AND seg = 47
), averages AS (
  SELECT window_start, xway, vid, min(time_s) AS first_time,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM kept
  GROUP BY ALL
)
SELECT vid, xway, avg_speed FROM averages
