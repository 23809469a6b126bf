WITH decoded AS (
  SELECT
    line_id,
    TRY_CAST(f[1] AS BIGINT) AS time_s,
    TRY_CAST(f[4] AS INTEGER) AS xway,
    TRY_CAST(f[5] AS INTEGER) AS lane
  FROM (
    SELECT *, [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN string_split(line, ',')] AS f
    FROM report_lines
  )
)
SELECT * FROM decoded WHERE COLUMNS(*) IS NOT NULL
