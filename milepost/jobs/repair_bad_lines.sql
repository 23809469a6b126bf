WITH plain AS (
  SELECT line_id, line,
    translate(
      replace(line, chr(65279), ''),
      array_to_string([chr([65296, 1632, 1776][i // 10 + 1] + i::INT % 10) FOR i IN range(30)], ''),
      repeat('0123456789', 3)
    ) AS text
  FROM report_lines
), parts AS (
  SELECT line_id,
    [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN string_split(line, ',')] AS strict,
    [
      regexp_extract(regexp_replace(part, '^\s*"(\S*)"\s*$', '\1'), '^\s*([+-]?\d+)(\.0*)?\s*$', 1)
      FOR part IN string_split(text, if(contains(text, ','), ',', ';'))
    ] AS forgiving
  FROM plain
), decoded AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS time_s, TRY_CAST(f[2] AS INTEGER) AS vid,
    TRY_CAST(f[3] AS INTEGER) AS speed, TRY_CAST(f[4] AS INTEGER) AS xway,
    TRY_CAST(f[5] AS INTEGER) AS lane, TRY_CAST(f[6] AS INTEGER) AS dir,
    TRY_CAST(f[7] AS INTEGER) AS seg
  FROM (SELECT line_id, unnest([strict, forgiving]) AS f FROM parts)
)
-- A sound line decodes in both ways, a repaired one only in the forgiving way.
SELECT * FROM decoded
WHERE COLUMNS(*) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY line_id) = 1
