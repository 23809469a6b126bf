SELECT report_id, time_s,
  CASE WHEN time_s BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(time_s * 1000000)
  END AS event_ts
FROM position_reports
