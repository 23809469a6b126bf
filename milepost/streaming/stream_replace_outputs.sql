WITH decoded AS (
  SELECT delivery,
    [if(regexp_full_match(field, '[+-]?[0-9]+'), field, NULL)
      FOR field IN string_split(line, ',')[:7]] AS fields,
    TRY_CAST(fields[1] AS BIGINT) AS time_s, TRY_CAST(fields[2] AS INTEGER) AS vid,
    TRY_CAST(fields[3] AS INTEGER) AS speed, TRY_CAST(fields[4] AS INTEGER) AS xway,
    TRY_CAST(fields[7] AS INTEGER) AS seg
  FROM report_lines
), kept AS (
  SELECT *, if(seg = 48, 1, 2) AS run_no, time_s::HUGEINT - (time_s % 3600 + 3600) % 3600 AS hour
  FROM decoded
  WHERE seg IN (47, 48) AND COLUMNS(['time_s', 'vid', 'speed', 'xway']) IS NOT NULL
), on_time AS (
  SELECT * FROM kept
  QUALIFY run_no = 2 OR hour >= coalesce(max(hour) OVER (
    PARTITION BY run_no ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), hour)
), averages AS (
  SELECT run_no, hour, xway, vid, (sum(speed) // count(*))::INTEGER AS avg_speed
  FROM on_time
  GROUP BY ALL
)
SELECT run_no, 'averages' AS output_name, vid, xway, avg_speed FROM averages
UNION ALL
SELECT run_no, 'fastest', vid, xway, avg_speed FROM averages
QUALIFY row_number() OVER (PARTITION BY run_no, hour, xway ORDER BY avg_speed DESC, vid) = 1
