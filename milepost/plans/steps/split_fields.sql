SELECT line_id, f[1] AS time_s, f[2] AS vid, f[3] AS speed, f[4] AS xway, f[5] AS lane,
  f[6] AS dir, f[7] AS seg
FROM (SELECT line_id, string_split(line, ',') AS f FROM report_lines)
