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
), verdicts AS (
  SELECT file_name, line_id, job,
    bool_or(fault IS NOT NULL AND CASE job
      WHEN 'exit' THEN field IN ('time', 'xway', 'lane')
      WHEN 'speeding' THEN field <> 'lane'
      ELSE field NOT IN ('lane', 'dir')
    END) AS bad
  FROM (SELECT *, unnest(['exit', 'speeding', 'segment']) AS job FROM checked)
  GROUP BY ALL
)
SELECT file_name, job, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
  min(line_id) FILTER (bad) AS first_bad_line_id, NOT bool_or(bad) AS accepted
FROM verdicts
GROUP BY ALL
