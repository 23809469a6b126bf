SELECT delivery, line FROM report_lines
