WITH decoded AS (
  SELECT
    line_id,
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
)
SELECT *,
  CASE WHEN time_s BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(time_s * 1000000)
  END AS event_ts
FROM decoded
WHERE COLUMNS(*) IS NOT NULL
