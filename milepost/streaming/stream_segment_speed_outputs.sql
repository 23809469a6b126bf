WITH decoded AS (
  SELECT
    delivery,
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
), reached AS (
  SELECT delivery, max(window_start) AS window_start FROM kept GROUP BY delivery
), in_time AS (
  SELECT * FROM kept
  WHERE NOT EXISTS (
    FROM reached
    WHERE reached.delivery < kept.delivery AND reached.window_start > kept.window_start
  )
), averages AS (
  SELECT window_start, xway, vid, min(time_s) AS first_time,
    (sum(speed) // count(speed))::INTEGER AS avg_speed
  FROM in_time
  GROUP BY ALL
)
SELECT 'averages' AS output_name, vid, xway, avg_speed FROM averages
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM averages
QUALIFY row_number() OVER (PARTITION BY window_start, xway ORDER BY avg_speed DESC, vid) = 1
