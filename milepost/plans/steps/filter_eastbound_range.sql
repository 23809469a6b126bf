SELECT * FROM position_reports WHERE dir = 0 AND seg BETWEEN 45 AND 60
