WITH layout(position, field) AS (
  VALUES (1, 'time'), (2, 'vid'), (3, 'speed'), (4, 'xway'), (5, 'lane'), (6, 'dir'), (7, 'seg')
), checked AS (
  SELECT *, string_split(line, ',')[position] AS text,
    CASE
      WHEN coalesce(text, '') = '' THEN 'missing'
      WHEN NOT regexp_full_match(text, '[+-]?[0-9]+') THEN 'not_integer'
      WHEN field = 'time' AND TRY_CAST(text AS BIGINT) IS NULL THEN 'overflow'
      WHEN field <> 'time' AND TRY_CAST(text AS INTEGER) IS NULL THEN 'overflow'
    END AS fault
  FROM (SELECT *, unnest(range(1, 8)) AS position FROM report_lines)
  JOIN layout USING (position)
)
SELECT line_id, file_name, line,
  arg_min(field, position) AS bad_field,
  arg_min(fault, position) AS reason,
  bool_or(field IN ('time', 'xway', 'lane')) AS stops_exit_job,
  bool_or(field <> 'lane') AS stops_speeding_job,
  bool_or(field NOT IN ('lane', 'dir')) AS stops_segment_job
FROM checked
WHERE fault IS NOT NULL
GROUP BY ALL
