SELECT * FROM position_reports WHERE seg = 47
